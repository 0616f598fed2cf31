"""The log store and the jobs that change it: atomic commits, restarts and boundaries."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reqlens.config import CSV_HEADER
from reqlens.operators.feeds import FEEDS
from reqlens.plans import operations
from reqlens.sources.store import LogStore
from reqlens.sources.tables import SYSTEM_LOGS, read_table
from tests.conftest import data_dir
from tests.helpers import as_multiset, spark_rows

AS_OF = dt.datetime(2026, 1, 1)


def _lines(spark, files: dict[str, list[str]]):
    rows = []
    for name, lines in files.items():
        rows.append((name, 1, ",".join(CSV_HEADER)))
        rows += [(name, i + 2, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _store(spark, scratch_dir, tables=None):
    return LogStore.create(spark, os.path.join(scratch_dir, "store"), tables)


# Made-up request lines for the tests.
GOOD = "10.0.0.1,/a,200,2025-12-31 23:30:00.000,120,5,1"
SLOW = "10.0.0.2,/b,500,2025-12-31 23:40:00.250,2500,,"
BAD = "10.0.0.3,,200,2025-12-31 23:41:00.000,5,1,1"


def _log(i, ts, status=200, ms=100):
    return (i, "10.0.0.1", "/a", status, ts, ms, None, None, None, AS_OF)


def test_retention_cutoff_and_second_run(spark, scratch_dir):
    cutoff = AS_OF - dt.timedelta(days=90)
    rows = [
        _log(1, cutoff - dt.timedelta(days=10)),
        _log(1, cutoff - dt.timedelta(days=10)),          # an appended repeat of the same row
        _log(2, cutoff - dt.timedelta(milliseconds=1)),   # on the cutoff's own date, just before it
        _log(3, cutoff),                                   # exactly at the cutoff: kept
        _log(4, cutoff + dt.timedelta(hours=1)),
        _log(5, cutoff - dt.timedelta(days=30)),          # already archived
    ]
    logs = spark.createDataFrame(rows, SYSTEM_LOGS)
    archive = logs.where(F.col("id") == 5).dropDuplicates(["id"]).withColumn(
        "archived_at", F.lit("2025-09-01 00:00:00").cast("timestamp_ntz"))
    store = _store(spark, scratch_dir, {"system_logs": logs, "system_logs_archive": archive})
    r = operations.archive_and_purge_logs(store, AS_OF).collect()[0]
    assert (r.status, r.archived_rows, r.deleted_rows, r.run_time) == ("archive_completed", 2, 4, AS_OF)
    assert sorted(x.id for x in store.table("system_logs").collect()) == [3, 4]
    assert sorted(x.id for x in store.table("system_logs_archive").collect()) == [1, 2, 5]
    again = operations.archive_and_purge_logs(store, AS_OF).collect()[0]
    assert (again.archived_rows, again.deleted_rows) == (0, 0)


def test_health_check_inserts_once(spark, scratch_dir):
    rows = [_log(i, AS_OF - dt.timedelta(minutes=5), status=500 if i % 2 else 200, ms=1500) for i in range(1, 11)]
    store = _store(spark, scratch_dir, {"system_logs": spark.createDataFrame(rows, SYSTEM_LOGS)})
    first = operations.system_health_check(store, AS_OF).collect()[0]
    assert first.alerts_inserted == 3 and first.total_requests_60m == 10
    alerts = store.table("alerts").collect()
    assert sorted(a.metric_name for a in alerts) == ["avg_execution_time_sec", "error_rate_pct", "sla_breach_rate_pct"]
    assert len({a.alert_id for a in alerts}) == 3 and all(a.alert_time == AS_OF for a in alerts)
    assert [a.metric_value for a in alerts if a.metric_name == "avg_execution_time_sec"][0] == pytest.approx(1.5)
    second = operations.system_health_check(store, AS_OF).collect()[0]
    assert second.alerts_inserted == 0 and store.table("alerts").count() == 3


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_refresh_matches_direct_reports(spark, scratch_dir, scale):
    tables_dir = data_dir(scale)
    logs = read_table(spark, tables_dir, "system_logs")
    store = _store(spark, scratch_dir, {"system_logs": logs})
    counts = {r.feed_name: r.row_count for r in operations.dashboard_feed_refresh(store).collect()}
    assert set(counts) == set(FEEDS)
    for name, feed in FEEDS.items():
        expected = spark_rows(feed(logs))
        assert counts[name] == len(expected)
        assert as_multiset(spark_rows(store.table(name))) == as_multiset(expected)


def test_daily_cycle_failure_leaves_no_writes(spark, scratch_dir, monkeypatch):
    tables_dir = data_dir("sf0.001")
    store = _store(spark, scratch_dir, {"system_logs": read_table(spark, tables_dir, "system_logs")})
    version = store.version()

    def broken(tx):
        raise RuntimeError("feed step failed")

    monkeypatch.setattr(operations, "feeds_step", broken)
    with pytest.raises(RuntimeError):
        operations.daily_operations_run(store, read_table(spark, tables_dir, "log_lines"), AS_OF)
    assert store.version() == version
    assert store.table("etl_metrics").count() == 0 and store.table("alerts").count() == 0


def test_daily_cycle_totals(spark, scratch_dir):
    tables_dir = data_dir("sf0.001")
    seeded = {n: read_table(spark, tables_dir, n) for n in ("system_logs", "system_logs_archive", "alerts")}
    store = _store(spark, scratch_dir, seeded)
    lines = read_table(spark, tables_dir, "log_lines")
    row = operations.daily_operations_run(store, lines, AS_OF).collect()[0]
    assert row.files_loaded == lines.select("file_name").distinct().count()
    assert row.rows_inserted + row.rows_rejected == lines.where("line_no > 1").count()
    assert row.feeds_refreshed == 6
    assert store.table("etl_metrics").count() == row.files_loaded


def test_report_refresh_matches_direct_reports(spark, scratch_dir):
    from reqlens.operators import diagnostics as D

    tables_dir = data_dir("odd")
    seeded = {n: read_table(spark, tables_dir, n) for n in ("system_logs", "rejected_logs", "etl_metrics")}
    store = _store(spark, scratch_dir, seeded)
    counts = {r.report_name: r.row_count for r in operations.diagnostics_report_refresh(store, AS_OF).collect()}
    assert len(counts) == 14
    logs = seeded["system_logs"]
    direct = {
        "system_problem_summary": D.system_problem_summary(logs),
        "high_error_endpoints": D.high_error_endpoints(logs),
        "endpoint_action_matrix": D.endpoint_action_matrix(logs),
        "hourly_bottlenecks": D.hourly_bottlenecks(logs),
        "query_complexity": D.query_complexity(logs),
        "endpoint_root_cause": D.endpoint_root_cause(logs),
        "slow_query_evidence": D.slow_query_evidence(logs),
        "recent_daily_trend": D.recent_daily_trend(logs, AS_OF),
        "rejection_actions": D.rejection_actions(seeded["rejected_logs"]),
    }
    for name, df in direct.items():
        expected = spark_rows(df)
        assert counts[name] == len(expected)
        assert as_multiset(spark_rows(store.table(name))) == as_multiset(expected)


def test_concurrent_commit_conflicts(spark, scratch_dir):
    from reqlens.sources.fs import CommitConflict

    store = _store(spark, scratch_dir)
    first, second = store.begin(), store.begin()
    first.append("alerts", spark.createDataFrame([(1, None, "x", None, None, None)], store.table("alerts").schema))
    first.commit("one")
    second.append("alerts", spark.createDataFrame([(2, None, "y", None, None, None)], store.table("alerts").schema))
    with pytest.raises(CommitConflict):
        second.commit("two")
    assert [r.alert_id for r in store.table("alerts").collect()] == [1]


def test_api_deliveries_from_folder(spark, scratch_dir):
    from reqlens.plans.api import api_log_ingest, read_api_deliveries

    folder = os.path.join(scratch_dir, "api")
    os.makedirs(os.path.join(folder, "2025-12-31"))
    # made-up request bodies for the test
    bodies = {
        "2025-12-31/d1.jsonl": [
            '{"ip":"10.0.0.1","endpoint":"/a","status":200,"timestamp":"2025-12-31 23:00:00.1",'
            '"execution_time":5,"rows_scanned":null,"joins_count":0}',
            '{"ip":"10.0.0.1","endpoint":"/a"}',
        ],
        "2025-12-31/d2.jsonl": [
            '{"ip":"10.0.0.2","endpoint":"/b","status":"404","timestamp":"2025-12-31 23:00:00.2",'
            '"execution_time":"7","rows_scanned":"3","joins_count":"1"}',
        ],
    }
    for name, lines in bodies.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    requests = read_api_deliveries(spark, folder)
    assert requests.count() == 3
    store = _store(spark, scratch_dir)
    out = {r.delivery: r for r in api_log_ingest(store, requests, AS_OF).collect()}
    assert (out["2025-12-31/d1.jsonl"].inserted_rows, out["2025-12-31/d1.jsonl"].rejected_rows) == (1, 1)
    assert (out["2025-12-31/d2.jsonl"].total_rows, out["2025-12-31/d2.jsonl"].source_type) == (1, "api")
    rejects = store.table("rejected_logs").collect()
    assert [(r.reason, r.line_number, r.source_type) for r in rejects] == [("Invalid payload", 2, "api")]


def test_daily_cycle_rerun_changes_nothing(spark, scratch_dir):
    tables_dir = data_dir("sf0.001")
    seeded = {n: read_table(spark, tables_dir, n) for n in ("system_logs", "system_logs_archive", "alerts")}
    store = _store(spark, scratch_dir, seeded)
    lines = read_table(spark, tables_dir, "log_lines")
    operations.daily_operations_run(store, lines, AS_OF).collect()
    rows_before = store.table("system_logs").count()
    again = operations.daily_operations_run(store, lines, AS_OF).first()
    assert (again.files_loaded, again.rows_inserted, again.archived_rows, again.deleted_rows, again.alerts_inserted) == (0, 0, 0, 0, 0)
    assert again.feeds_refreshed == 6
    assert store.table("system_logs").count() == rows_before
