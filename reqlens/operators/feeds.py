"""Dashboard feeds: the tables a BI dashboard reads.

Each feed is a report over ``system_logs``; ``reqlens.plans.operations`` refreshes all of
them from one snapshot. Every feed also accepts a ``request_rollup`` of the log
(``rolled=True``), so a refresh scans the log once and derives all six feeds from the
rollup. The status-distribution feed is ``reqlens.operators.reports.status_distribution``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.functions import measures as M
from reqlens.operators.reports import status_distribution

__all__ = [
    "feed_kpi_summary", "feed_daily_trend", "feed_top_endpoints", "feed_slow_endpoints",
    "feed_hourly_db_load", "status_distribution", "FEEDS",
]


def feed_kpi_summary(logs: DataFrame, rolled: bool = False) -> DataFrame:
    return M.aggregate_requests(logs, sums=("n", "ms", "n_ok", "n_err", "n_nf", "n_sla"), rolled=rolled).select(
        M.total_requests(), M.avg_sec(), F.col("n_err").cast("long").alias("error_count"),
        M.success_pct(), M.error_pct(), M.not_found_pct(), M.sla_pct(), M.health_pct(),
    )


def feed_daily_trend(logs: DataFrame, rolled: bool = False) -> DataFrame:
    return (
        M.aggregate_requests(logs, M.date_key(rolled), sums=("n", "ms", "n_err", "n_sla"), rolled=rolled)
        .select("request_date", M.total_requests(), M.avg_sec(), M.error_pct(), M.sla_pct())
        .orderBy("request_date")
    )


def _endpoint_feed(logs: DataFrame, rolled: bool) -> DataFrame:
    return M.aggregate_requests(logs, "endpoint", sums=("n", "ms", "max_ms", "n_err", "n_sla"), rolled=rolled).select(
        "endpoint", M.total_requests(), M.avg_sec(), M.max_sec(), M.error_pct(), M.sla_pct(),
    )


def feed_top_endpoints(logs: DataFrame, limit: int = 10, rolled: bool = False) -> DataFrame:
    return (
        _endpoint_feed(logs, rolled)
        .orderBy(F.col("total_requests").desc(), F.col("avg_execution_time_sec").desc(), F.col("endpoint").asc())
        .limit(limit)
    )


def feed_slow_endpoints(logs: DataFrame, limit: int = 10, min_requests: int = 10, rolled: bool = False) -> DataFrame:
    return (
        _endpoint_feed(logs, rolled)
        .where(F.col("total_requests") >= min_requests)
        .orderBy(F.col("avg_execution_time_sec").desc(), F.col("total_requests").desc(), F.col("endpoint").asc())
        .limit(limit)
    )


def feed_hourly_db_load(logs: DataFrame, rolled: bool = False) -> DataFrame:
    return (
        M.aggregate_requests(logs, M.hour_key(rolled), sums=("n", "ms", "rows_sum", "joins_sum"), rolled=rolled)
        .select("hour_of_day", M.total_requests(), M.avg_sec(), M.avg_rows(), M.avg_joins())
        .orderBy("hour_of_day")
    )


# Every feed, by the name of its stored table.
FEEDS = {
    "feed_kpi_summary": feed_kpi_summary,
    "feed_daily_trend": feed_daily_trend,
    "feed_top_endpoints": feed_top_endpoints,
    "feed_slow_endpoints": feed_slow_endpoints,
    "status_distribution": status_distribution,
    "feed_hourly_db_load": feed_hourly_db_load,
}
