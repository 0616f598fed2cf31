"""Constraint counts on built tables that break each kind of rule once or twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reqlens.operators.quality import check_constraints
from reqlens.sources.tables import STORE_SCHEMAS

T = dt.datetime(2025, 12, 31)


def test_each_rule_kind(spark):
    # made-up rows for the test
    logs = [
        (1, "10.0.0.1", "/a", 200, T, 5, None, None, "run-1", T),
        (1, "10.0.0.1", "/a", 200, T, 5, None, None, "run-1", T),            # repeated id
        (2, "x" * 46, "/b" * 200, 999, T, -1, -5, -1, "r" * 37, T),         # long ip/endpoint/run, bad values
        (3, None, "/c", 404, None, 1, 0, 0, None, T),                        # null ip and timestamp
    ]
    runs = [("run-1", "csv", 1, 1, 0, T, None), ("run-2", "ftp", -1, 0, 0, T, "n" * 501)]
    rejects = [(1, "run-1", "csv", 2, "Missing endpoint", "{}", T), (2, "run-9", "csv", 3, "r" * 101, "{}", T)]
    alerts = [(1, None, "error_rate_pct", Decimal("9.00"), "HIGH", T), (1, None, None, None, "s" * 21, None)]
    config = [(1, "error_rate_pct", Decimal("5.00"), ">", None), (2, "m" * 101, Decimal("1.00"), ">=<>=<>=<>=", T)]
    tables = {
        "system_logs": spark.createDataFrame(logs, STORE_SCHEMAS["system_logs"].simpleString()),
        "etl_metrics": spark.createDataFrame(runs, STORE_SCHEMAS["etl_metrics"].simpleString()),
        "rejected_logs": spark.createDataFrame(rejects, STORE_SCHEMAS["rejected_logs"].simpleString()),
        "system_logs_archive": spark.createDataFrame([], STORE_SCHEMAS["system_logs_archive"].simpleString()),
        "alerts": spark.createDataFrame(alerts, STORE_SCHEMAS["alerts"].simpleString()),
        "alert_threshold_config": spark.createDataFrame(config, STORE_SCHEMAS["alert_threshold_config"].simpleString()),
    }
    got = {(r.table_name, r.constraint_name): r.violations for r in check_constraints(tables).collect()}
    expected_nonzero = {
        ("system_logs", "primary_key"): 1,
        ("system_logs", "length_ip"): 1, ("system_logs", "length_endpoint"): 1, ("system_logs", "length_etl_run_id"): 1,
        ("system_logs", "check_status"): 1, ("system_logs", "check_execution_time"): 1,
        ("system_logs", "check_rows_scanned"): 1, ("system_logs", "check_joins_count"): 1,
        ("system_logs", "not_null_ip"): 1, ("system_logs", "not_null_timestamp"): 1,
        ("etl_metrics", "check_total_rows"): 1, ("etl_metrics", "check_source_type"): 1, ("etl_metrics", "length_notes"): 1,
        ("rejected_logs", "foreign_key_etl_run_id"): 1, ("rejected_logs", "length_reason"): 1,
        ("alerts", "primary_key"): 1, ("alerts", "length_severity"): 1,
        ("alert_threshold_config", "length_metric_name"): 1, ("alert_threshold_config", "length_comparison_operator"): 1,
    }
    assert {k: v for k, v in got.items() if v} == expected_nonzero
    assert ("system_logs_archive", "primary_key") in got and len(got) == 65
