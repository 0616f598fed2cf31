"""Every report against its expected DuckDB SQL, on two snapshot folders."""

from __future__ import annotations

import pytest

from reqlens.operators.sql import expected_sql, expected_sql_names
from reqlens.plans import reports as jobs
from tests.conftest import data_dir
from tests.helpers import as_multiset, duck_rows, spark_rows

TABLES = ["system_logs", "rejected_logs", "etl_metrics", "system_logs_archive", "alerts", "alert_threshold_config"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_sql_names())
def test_report_matches_expected_sql(spark, name, scale):
    tables_dir = data_dir(scale)
    df = getattr(jobs, f"{name}_job")(spark, tables_dir)
    cols, expected = duck_rows(expected_sql(name), tables_dir, TABLES)
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert as_multiset(got) == as_multiset(expected)


@pytest.mark.parametrize("name", ["endpoint_summary", "endpoint_risk_score", "hourly_traffic",
                                  "daily_latency_errors", "latency_buckets", "rejection_actions"])
def test_report_row_order(spark, name):
    """Reports with a display order list rows in that order."""
    tables_dir = data_dir("sf0.01")
    df = getattr(jobs, f"{name}_job")(spark, tables_dir)
    _, expected = duck_rows(expected_sql(name), tables_dir, TABLES)
    assert spark_rows(df) == expected
