"""Physical plans: filters reach the scan, reads are pruned, top-k stays top-k, no Python runs."""

from __future__ import annotations

import contextlib
import io

import pytest

from reqlens.plans import reports as jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _job_names():
    return sorted(n[:-4] for n in dir(jobs) if n.endswith("_job"))


@pytest.mark.parametrize("name", _job_names())
def test_no_python_in_plans(spark, name):
    if name == "alert_history_replay":
        df = jobs.alert_history_replay_job(spark, data_dir("sf0.001"))
    else:
        df = getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001"))
    text = plan(df)
    assert not any(node in text for node in PYTHON_NODES), name


def test_status_filter_is_pushed(spark):
    text = plan(jobs.error_requests_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,500)]" in text


@pytest.mark.parametrize("name", ["recent_daily_trend", "health_window_metrics"])
def test_time_window_is_pushed(spark, name):
    text = plan(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(timestamp," in text


def test_reads_are_pruned(spark):
    text = plan(jobs.avg_latency_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<execution_time:int>" in text
    text = plan(jobs.status_distribution_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<status:smallint>" in text


@pytest.mark.parametrize("name", ["top_endpoints_by_traffic", "slow_query_evidence", "feed_slow_endpoints",
                                  "heavy_minute_buckets", "high_error_endpoints"])
def test_top_k_plans(spark, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001")))


def test_grouped_report_shuffles_once_before_sorting(spark):
    text = plan(jobs.endpoint_summary_job(spark, data_dir("sf0.001")))
    assert text.count("hashpartitioning(endpoint") == 1
    assert "partial_count(1)" in text and "partial_sum" in text
