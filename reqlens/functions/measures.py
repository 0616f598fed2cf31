"""The shared vocabulary of request measures.

Reports group request rows, take a handful of integer sums per group and derive every
rate, mean and score from those sums. Sums combine exactly across partial and final
aggregation, so a hot endpoint or hour is pre-aggregated on each executor before the
shuffle and only one small row per group and partition crosses the network.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.config import SLA_MS
from reqlens.functions.exact import ms_to_seconds, pct, round_ratio, seconds_from_ms


def _flag_sum(cond: Column) -> Column:
    # sum, not count_if, so a global aggregate over no rows yields null, not 0
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def request_sums() -> dict[str, Column]:
    """Aggregate expressions over request rows, keyed by their output name."""
    status = F.col("status")
    ms = F.col("execution_time")
    return {
        "n": F.count(F.lit(1)),
        "n_ok": _flag_sum(status == 200),
        "n_err": _flag_sum(status == 500),
        "n_nf": _flag_sum(status == 404),
        "n_4xx5xx": _flag_sum(status >= 400),
        "n_sla": _flag_sum(ms > SLA_MS),
        "ms": F.sum(ms.cast("long")),
        "max_ms": F.max(ms),
        "rows_sum": F.sum(F.coalesce(F.col("rows_scanned").cast("long"), F.lit(0))),
        "joins_sum": F.sum(F.coalesce(F.col("joins_count").cast("long"), F.lit(0))),
    }


def request_rollup(logs: DataFrame) -> DataFrame:
    """All request sums by endpoint, and again by date, hour of day and status, from one scan.

    Every report keyed by endpoint, date, hour or status, or by nothing, re-aggregates exactly
    from one of the two halves. Its size follows the endpoints and the hours, not the traffic
    or their product.
    """
    keyed = logs.select(
        "endpoint", F.to_date("timestamp").alias("request_date"), F.hour("timestamp").cast("int").alias("hour_of_day"),
        F.col("status").alias("request_status"), "status", "execution_time", "rows_scanned", "joins_count")
    times = ["request_date", "hour_of_day", "request_status"]
    sums = [column.alias(name) for name, column in request_sums().items()]
    return keyed.groupingSets([["endpoint"], times], "endpoint", *times).agg(
        (F.grouping("endpoint") == 0).alias("by_endpoint"), *sums).withColumnRenamed("request_status", "status")


def rolled_sums() -> dict[str, Column]:
    """The expressions of ``request_sums`` over one half of a ``request_rollup`` instead of raw rows."""
    return {name: F.max(name) if name == "max_ms" else F.sum(name) for name in request_sums()} | {
        "n": F.coalesce(F.sum("n"), F.lit(0))}


def date_key(rolled: bool = False) -> Column:
    return (F.col("request_date") if rolled else F.to_date("timestamp")).alias("request_date")


def hour_key(rolled: bool = False) -> Column:
    return (F.col("hour_of_day") if rolled else F.hour("timestamp").cast("int")).alias("hour_of_day")


def aggregate_requests(
    logs: DataFrame, *keys: Column | str, sums: tuple[str, ...] | None = None, rolled: bool = False
) -> DataFrame:
    """Group ``logs`` by ``keys`` (none: one global row) and compute the named sums.

    With ``rolled``, ``logs`` is a ``request_rollup`` and the sums re-aggregate it.
    """
    exprs = rolled_sums() if rolled else request_sums()
    if rolled:
        logs = logs.where(F.col("by_endpoint") == ("endpoint" in [k for k in keys if isinstance(k, str)]))
    names = sums if sums is not None else tuple(exprs)
    aggs = [exprs[name].alias(name) for name in names]
    grouped = logs.groupBy(*keys) if keys else logs.groupBy()
    return grouped.agg(*aggs)


# Derived measures over the columns produced by aggregate_requests.

def total_requests() -> Column:
    return F.col("n").cast("long").alias("total_requests")


def avg_sec(name: str = "avg_execution_time_sec") -> Column:
    return seconds_from_ms(F.col("ms"), F.col("n")).alias(name)


def max_sec(name: str = "max_execution_time_sec") -> Column:
    return ms_to_seconds(F.col("max_ms")).alias(name)


def success_pct() -> Column:
    return pct(F.col("n_ok"), F.col("n")).alias("success_rate_pct")


def error_pct(count: str = "n_err") -> Column:
    return pct(F.col(count), F.col("n")).alias("error_rate_pct")


def not_found_pct() -> Column:
    return pct(F.col("n_nf"), F.col("n")).alias("not_found_rate_pct")


def sla_pct() -> Column:
    return pct(F.col("n_sla"), F.col("n")).alias("sla_breach_rate_pct")


def avg_rows() -> Column:
    return round_ratio(F.col("rows_sum"), F.col("n"), 2).alias("avg_rows_scanned")


def avg_joins() -> Column:
    return round_ratio(F.col("joins_sum"), F.col("n"), 2).alias("avg_joins_count")


def health_pct() -> Column:
    """(50·ok + 30·(n − err) + 20·(n − sla)) / n, two places; 0–100."""
    n = F.col("n").cast("decimal(38,0)")
    num = F.col("n_ok") * 50 + (n - F.col("n_err")) * 30 + (n - F.col("n_sla")) * 20
    return round_ratio(num, F.col("n"), 2).alias("health_score_pct")


def risk_score() -> Column:
    """0.50·err% + 0.35·sla% + 15·min(avg_s / 0.5, 2) on unrounded inputs, two places.

    Over the common denominator 100·n this is
    5000·err + 3500·sla + min(3·ms, 3000·n).
    """
    n = F.col("n").cast("decimal(38,0)")
    latency = F.least(F.col("ms").cast("decimal(38,0)") * 3, n * 3000)
    num = F.col("n_err").cast("decimal(38,0)") * 5000 + F.col("n_sla").cast("decimal(38,0)") * 3500 + latency
    return round_ratio(num, n * 100, 2).alias("endpoint_risk_score")


# Threshold tests on unrounded measures, as exact decimal cross-multiplications.

def _int(name: str) -> Column:
    return F.col(name).cast("decimal(38,0)")


def _dec(value: float | int) -> Column:
    return F.lit(Decimal(str(value)))


def rate_at_least(count: str, percent: float) -> Column:
    """``100·count/n ≥ percent``."""
    return _int(count) * 100 >= _int("n") * _dec(percent)


def mean_sec_at_least(seconds: float) -> Column:
    """``ms/(1000·n) ≥ seconds``."""
    return _int("ms") >= _int("n") * _dec(seconds) * 1000


def mean_sec_above(seconds: float) -> Column:
    """``ms/(1000·n) > seconds``."""
    return _int("ms") > _int("n") * _dec(seconds) * 1000


def mean_at_least(total: str, value: float) -> Column:
    """``total/n ≥ value``."""
    return _int(total) >= _int("n") * _dec(value)


def mean_above(total: str, value: float) -> Column:
    """``total/n > value``."""
    return _int(total) > _int("n") * _dec(value)


def first_match(branches: list[tuple[Column, str]], default: str) -> Column:
    """The label of the first branch whose condition holds, else ``default``."""
    out = None
    for cond, label in branches:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)
