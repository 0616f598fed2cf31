"""Store-changing operations: retention, the health check, feed and report refreshes,
and the daily cycle that chains them.

Each operation is a *step* that stages its writes in a store transaction and returns
plain counts; the public functions run one step and commit it. The daily cycle runs
four steps in one transaction, each seeing the writes of the steps before it, and
commits once, so a failure anywhere leaves the store as it was.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqlens.config import DEFAULT_AS_OF
from reqlens.functions import measures as M
from reqlens.functions.times import ntz
from reqlens.operators import alerting as A
from reqlens.operators import diagnostics as D
from reqlens.operators.feeds import FEEDS
from reqlens.operators.notifications import alert_episodes, unannounced
from reqlens.plans.ingest import load_files
from reqlens.sources.store import LogStore, Transaction, stage_store
from reqlens.sources.tables import read_table

RETENTION = dt.timedelta(days=90)


def _count(tx: Transaction, name: str, entries: list[dict]) -> int:
    return _read(tx, name, entries).count() if entries else 0


def _read(tx: Transaction, name: str, entries: list[dict]) -> DataFrame:
    return tx.store.read_entries(tx.state, name, entries)


# Retention.

@dataclass
class RetentionResult:
    archived_rows: int
    deleted_rows: int


def retention_step(tx: Transaction, as_of: dt.datetime = DEFAULT_AS_OF) -> RetentionResult:
    """Archive requests older than 90 days, then drop them from ``system_logs``.

    A row is expired if ``timestamp < as_of − 90 days``. Dates wholly before the cutoff
    are dropped as folders; only the cutoff's own date is read and rewritten. Each expired
    id not yet archived is archived once; the archive append and the delete land in the
    same commit, so no row is ever deleted unarchived.
    """
    cutoff = as_of - RETENTION
    cutoff_day = cutoff.date().isoformat()
    entries = tx.entries("system_logs")
    whole = [e for e in entries if e["date"] is not None and e["date"] < cutoff_day]
    # the cutoff's own date, and attached datasets that mix dates, are split row by row
    edge = [e for e in entries if e["date"] is None or e["date"] == cutoff_day]
    kept = [e for e in entries if e not in whole and e not in edge]

    edge_rows = _read(tx, "system_logs", edge)
    before = F.col("timestamp") < ntz(cutoff)
    expired = _read(tx, "system_logs", whole).unionByName(edge_rows.where(before))
    deleted = expired.count()
    if deleted == 0:
        return RetentionResult(0, 0)

    # a request has the same time in both tables, so only expired dates of the archive can hold it
    archive_entries = [e for e in tx.entries("system_logs_archive") if e["date"] is None or e["date"] <= cutoff_day]
    archive = _read(tx, "system_logs_archive", archive_entries).where(before).select("id")
    fresh = (
        expired.dropDuplicates(["id"])
        .join(archive, "id", "left_anti")
        .withColumn("archived_at", ntz(as_of))
    )
    before_archive = tx.entries("system_logs_archive")
    tx.append("system_logs_archive", fresh)
    archived = _count(tx, "system_logs_archive", tx.entries("system_logs_archive")[len(before_archive):])

    retained = tx.write("system_logs", edge_rows.where(~before)) if edge else []
    tx.set_entries("system_logs", kept + retained)
    return RetentionResult(archived, deleted)


def archive_and_purge_logs(store: LogStore, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    tx = store.begin()
    result = retention_step(tx, as_of)
    tx.commit("archive_and_purge_logs", {"as_of": as_of.isoformat(), **result.__dict__})
    return store.spark.createDataFrame(
        [("archive_completed", result.archived_rows, result.deleted_rows, as_of)],
        "status string, archived_rows bigint, deleted_rows bigint, run_time timestamp_ntz",
    )


# Health check.

@dataclass
class HealthResult:
    total_requests_60m: int
    error_rate_pct: float
    avg_execution_time_sec: float
    sla_breach_rate_pct: float
    alerts_inserted: int


def health_step(tx: Transaction, as_of: dt.datetime = DEFAULT_AS_OF) -> HealthResult:
    """Measure the last 60 minutes, and append the alerts that survive the cooldown.

    New alerts carry ``alert_time = as_of`` and fresh ids, so a second check at the same
    moment is suppressed by the first one's alerts and inserts nothing.
    """
    # only date folders that can hold rows of the window are opened
    logs = tx.table("system_logs", since=(as_of - A.WINDOW).date())
    metrics = A.health_window_metrics(logs, as_of).first()
    fired = A.fired_rules(A.health_window_metrics(logs, as_of))
    kept = fired.join(A.recent_alerts(tx.table("alerts"), as_of), "metric_name", "left_anti")
    base = tx.next_id("alerts")
    # at most four rows, one per rule
    order = Window.orderBy("metric_name")
    alerts = kept.select(
        (F.lit(base) + F.row_number().over(order) - 1).cast("long").alias("alert_id"),
        F.lit(None).cast("string").alias("endpoint"), "metric_name", "metric_value", "severity",
        ntz(as_of).alias("alert_time"),
    )
    before = tx.entries("alerts")
    tx.append("alerts", alerts)
    inserted = _count(tx, "alerts", tx.entries("alerts")[len(before):])
    tx.set_next_id("alerts", base + inserted)
    return HealthResult(int(metrics["total_requests"]), float(metrics["error_rate_pct"]),
                        float(metrics["avg_execution_time_sec"]), float(metrics["sla_breach_rate_pct"]), inserted)


def system_health_check(store: LogStore, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    tx = store.begin()
    r = health_step(tx, as_of)
    tx.commit("system_health_check", {"as_of": as_of.isoformat(), **r.__dict__})
    return store.spark.createDataFrame(
        [("health_check_completed", r.total_requests_60m, r.error_rate_pct, r.avg_execution_time_sec,
          r.sla_breach_rate_pct, r.alerts_inserted, as_of)],
        "status string, total_requests_60m bigint, error_rate_pct double, avg_execution_time_sec double, "
        "sla_breach_rate_pct double, alerts_inserted bigint, run_time timestamp_ntz",
    )


# Notifications.

def alert_notifications(store: LogStore, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All alert episodes up to ``as_of``; those not announced yet are added to ``alert_outbox``.

    A sender reads the outbox; no later run adds an episode to it twice.
    """
    tx = store.begin()
    episodes = alert_episodes(tx.table("alerts"), as_of)
    fresh = unannounced(episodes, tx.table("alert_outbox"))
    tx.append("alert_outbox", fresh.select("metric_name", "endpoint", "opened_at", "message"))
    tx.commit("alert_notifications", {"as_of": as_of.isoformat()})
    return episodes


# Feed and report refreshes.

def feeds_step(tx: Transaction) -> dict[str, int]:
    """Recompute every dashboard feed from one snapshot of ``system_logs`` and replace it.

    The log is scanned once into a rollup by endpoint and by date, hour and status, which is
    persisted and re-aggregated by each feed; the six small feed writes run concurrently.
    """
    rollup = M.request_rollup(tx.table("system_logs")).persist(StorageLevel.MEMORY_AND_DISK)
    rollup.count()  # materialised once, before the concurrent feed writes read it
    counts = tx.replace_many({name: feed(rollup, rolled=True) for name, feed in FEEDS.items()})
    rollup.unpersist()
    return {name: counts[name] for name in FEEDS}


def dashboard_feed_refresh(store: LogStore) -> DataFrame:
    tx = store.begin()
    counts = feeds_step(tx)
    tx.commit("dashboard_feed_refresh", {"row_counts": counts})
    return store.spark.createDataFrame(list(counts.items()), "feed_name string, row_count bigint")


def _reports(tx: Transaction, as_of: dt.datetime, rollup: DataFrame) -> dict[str, DataFrame]:
    logs = tx.table("system_logs")
    return {
        "slow_query_evidence": D.slow_query_evidence(logs),
        "high_load_evidence": D.high_load_evidence(logs),
        "join_heavy_evidence": D.join_heavy_evidence(logs),
        # only the date folders of the trend's last seven days are opened
        "recent_daily_trend": D.recent_daily_trend(
            tx.table("system_logs", since=(as_of - dt.timedelta(days=7)).date()), as_of),
        "system_problem_summary": D.system_problem_summary(rollup, rolled=True),
        "alert_severity_classes": D.alert_severity_classes(logs),
        "high_error_endpoints": D.high_error_endpoints(rollup, rolled=True),
        "endpoint_action_matrix": D.endpoint_action_matrix(rollup, rolled=True),
        "hourly_bottlenecks": D.hourly_bottlenecks(rollup, rolled=True),
        "heavy_minute_buckets": D.heavy_minute_buckets(logs),
        "query_complexity": D.query_complexity(rollup, rolled=True),
        "endpoint_root_cause": D.endpoint_root_cause(rollup, rolled=True),
        "rejection_actions": D.rejection_actions(tx.table("rejected_logs")),
        "etl_delay_status": D.etl_delay_status(tx.table("etl_metrics"), as_of),
    }


def reports_step(tx: Transaction, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, int]:
    """Recompute every diagnostics report from one snapshot and replace its table.

    The six reports built from per-endpoint, per-hour or global sums share one persisted
    rollup of the log; the evidence, trend, severity and minute reports read the rows.
    """
    rollup = M.request_rollup(tx.table("system_logs")).persist(StorageLevel.MEMORY_AND_DISK)
    rollup.count()  # materialised once, before the concurrent report writes read it
    frames = _reports(tx, as_of, rollup)
    counts = tx.replace_many(frames)
    rollup.unpersist()
    return {name: counts[name] for name in frames}


def diagnostics_report_refresh(store: LogStore, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the health check, then store every diagnostics report; one commit for all."""
    tx = store.begin()
    health = health_step(tx, as_of)
    counts = reports_step(tx, as_of)
    tx.commit("diagnostics_report_refresh", {"as_of": as_of.isoformat(), "alerts_inserted": health.alerts_inserted,
                                             "row_counts": counts})
    return store.spark.createDataFrame(list(counts.items()), "report_name string, row_count bigint")


# The daily cycle.

def daily_operations_run(
    store: LogStore, log_lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, file_names: DataFrame | None = None
) -> DataFrame:
    """Load pending files, apply retention, run the health check, refresh the feeds.

    All four steps stage their writes in one transaction at the same ``as_of`` and the
    cycle commits once at the end: a failed step raises and leaves no writes at all.
    """
    tx = store.begin()
    load = load_files(tx, log_lines, as_of, file_names=file_names)
    retention = retention_step(tx, as_of)
    health = health_step(tx, as_of)
    feeds = feeds_step(tx)
    row = (load.files_loaded, load.rows_inserted, load.rows_rejected, retention.archived_rows,
           retention.deleted_rows, health.alerts_inserted, len(feeds))
    tx.commit("daily_operations_run", {"as_of": as_of.isoformat(), "summary": list(row)})
    return store.spark.createDataFrame(
        [row],
        "files_loaded bigint, rows_inserted bigint, rows_rejected bigint, archived_rows bigint, "
        "deleted_rows bigint, alerts_inserted bigint, feeds_refreshed bigint",
    )


# Jobs over a snapshot folder: each stages a working store seeded from it.

def archive_and_purge_logs_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return archive_and_purge_logs(stage_store(spark, tables_dir), as_of)


def system_health_check_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return system_health_check(stage_store(spark, tables_dir), as_of)


def alert_notifications_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return alert_notifications(stage_store(spark, tables_dir), as_of)


def dashboard_feed_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_feed_refresh(stage_store(spark, tables_dir))


def diagnostics_report_refresh_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return diagnostics_report_refresh(stage_store(spark, tables_dir), as_of)


def daily_operations_run_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    store = stage_store(spark, tables_dir)
    return daily_operations_run(store, read_table(spark, tables_dir, "log_lines"), as_of)
