"""Traffic, latency and error reports over the request log.

Each report takes the ``system_logs`` DataFrame and returns a small result. Every
measure derives from integer sums (see ``reqlens.functions.measures``), so the plans are
one partial aggregate per partition, one shuffle of pre-aggregated rows on the group
key, a final aggregate and, for top-k reports, a ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.functions import measures as M
from reqlens.functions.exact import pct


def _hour():
    return F.hour(F.col("timestamp")).cast("int").alias("hour_of_day")


# One-row headline figures.

def total_requests(logs: DataFrame) -> DataFrame:
    return logs.agg(F.count(F.lit(1)).cast("long").alias("total_requests"))


def success_rate(logs: DataFrame) -> DataFrame:
    return M.aggregate_requests(logs, sums=("n", "n_ok")).select(M.success_pct())


def error_rate(logs: DataFrame) -> DataFrame:
    return M.aggregate_requests(logs, sums=("n", "n_err")).select(M.error_pct())


def not_found_rate(logs: DataFrame) -> DataFrame:
    return M.aggregate_requests(logs, sums=("n", "n_nf")).select(M.not_found_pct())


def avg_latency(logs: DataFrame) -> DataFrame:
    return M.aggregate_requests(logs, sums=("n", "ms")).select(M.avg_sec())


def sla_breach_rate(logs: DataFrame) -> DataFrame:
    return M.aggregate_requests(logs, sums=("n", "n_sla")).select(M.sla_pct())


def error_requests(logs: DataFrame) -> DataFrame:
    # a plain comparison on status reaches the Parquet scan as a pushed filter
    return logs.where(F.col("status") == 500).agg(F.count(F.lit(1)).cast("long").alias("error_requests"))


def health_score(logs: DataFrame) -> DataFrame:
    return M.aggregate_requests(logs, sums=("n", "ms", "n_ok", "n_err", "n_nf", "n_sla")).select(
        M.total_requests(), M.avg_sec(), M.success_pct(), M.error_pct(), M.not_found_pct(),
        M.sla_pct(), M.health_pct(),
    )


# Per endpoint.

def _by_endpoint(logs: DataFrame, sums: tuple[str, ...]) -> DataFrame:
    return M.aggregate_requests(logs, "endpoint", sums=sums)


def top_endpoints_by_traffic(logs: DataFrame, limit: int = 10) -> DataFrame:
    return (
        _by_endpoint(logs, ("n", "ms", "n_err"))
        .orderBy(F.col("n").desc(), F.col("endpoint").asc())
        .limit(limit)
        .select("endpoint", M.total_requests(), M.avg_sec(), M.error_pct())
    )


def top_slow_endpoints(logs: DataFrame, limit: int = 10, min_requests: int = 10) -> DataFrame:
    return (
        _by_endpoint(logs, ("n", "ms", "max_ms"))
        .where(F.col("n") >= min_requests)
        .select("endpoint", M.total_requests(), M.avg_sec(), M.max_sec())
        .orderBy(F.col("avg_execution_time_sec").desc(), F.col("total_requests").desc(), F.col("endpoint").asc())
        .limit(limit)
    )


def endpoint_summary(logs: DataFrame, min_requests: int = 10) -> DataFrame:
    return (
        _by_endpoint(logs, ("n", "ms", "max_ms", "n_err", "n_sla"))
        .where(F.col("n") >= min_requests)
        .select("endpoint", M.total_requests(), M.avg_sec(), M.max_sec(), M.error_pct(), M.sla_pct())
        .orderBy(F.col("total_requests").desc(), F.col("avg_execution_time_sec").desc(), F.col("endpoint").asc())
    )


def endpoint_risk_score(logs: DataFrame) -> DataFrame:
    return (
        _by_endpoint(logs, ("n", "ms", "n_err", "n_sla"))
        .select("endpoint", M.total_requests(), M.avg_sec(), M.error_pct(), M.sla_pct(), M.risk_score())
        .orderBy(F.col("endpoint_risk_score").desc(), F.col("total_requests").desc(), F.col("endpoint").asc())
    )


# By hour of day, all dates pooled.

def hourly_traffic(logs: DataFrame) -> DataFrame:
    return (
        M.aggregate_requests(logs, _hour(), sums=("n", "ms", "n_err"))
        .select("hour_of_day", M.total_requests(), M.error_pct(), M.avg_sec())
        .orderBy("hour_of_day")
    )


def peak_traffic_hours(logs: DataFrame) -> DataFrame:
    return (
        M.aggregate_requests(logs, _hour(), sums=("n", "ms", "n_err"))
        .select("hour_of_day", M.total_requests(), M.avg_sec(), M.error_pct())
        .orderBy(F.col("total_requests").desc(), F.col("hour_of_day").asc())
    )


# By calendar date.

def daily_latency_errors(logs: DataFrame) -> DataFrame:
    return (
        M.aggregate_requests(logs, F.to_date("timestamp").alias("request_date"), sums=("n", "ms", "n_err"))
        .select("request_date", M.total_requests(), M.avg_sec(), M.error_pct())
        .orderBy("request_date")
    )


# Distributions.

def status_distribution(logs: DataFrame, rolled: bool = False) -> DataFrame:
    """Requests per status and their share of all requests.

    The total is a scalar subquery over the grouped counts, so the table is scanned
    once and no single partition ever holds more than the per-status rows.
    """
    counts = M.aggregate_requests(logs, "status", sums=("n",), rolled=rolled)
    total = counts.agg(F.sum("n")).scalar()
    return (
        counts.select(
            F.col("status").cast("smallint").alias("status"),
            F.col("n").cast("long").alias("total_requests"),
            pct(F.col("n"), total).alias("request_share_pct"),
        )
        .orderBy(F.col("total_requests").desc(), F.col("status").asc())
    )


def latency_bucket():
    ms = F.col("execution_time")
    return (
        F.when(ms <= 100, "Excellent").when(ms <= 300, "Good").when(ms <= 700, "Moderate").otherwise("Slow")
    )


def latency_buckets(logs: DataFrame) -> DataFrame:
    return (
        logs.groupBy(latency_bucket().alias("latency_bucket"))
        .agg(F.count(F.lit(1)).cast("long").alias("request_count"))
        .orderBy(F.col("request_count").desc(), F.col("latency_bucket").asc())
    )
