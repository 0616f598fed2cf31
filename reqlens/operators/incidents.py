"""Incident windows: stretches of degraded time buckets.

Traffic is cut into buckets of ``bucket_minutes`` (a divisor of 60). A bucket is degraded
when it holds at least ``min_requests`` requests and its error rate (status 500) reaches
``error_pct`` or its SLA-breach rate reaches ``sla_pct``, tested exactly on the counts.
Degraded buckets whose starts are at most ``max_gap_minutes`` apart belong to one
incident. Buckets are first reduced to one row each by a distributed aggregate; the
gaps-and-islands pass then runs over degraded buckets only, whose number is bounded by
the length of the period, not by traffic. ``peak_error_bucket`` is the incident's bucket
with the highest error rate (the latest of equal ones).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions import measures as M
from reqlens.functions.times import elapsed_whole, minute_text


def time_bucket(minutes: int, ts: str = "timestamp") -> Column:
    """The start of ``ts``'s bucket as text ``yyyy-MM-dd HH:mm:00``; ``minutes`` divides 60."""
    if 60 % minutes:
        raise ValueError("bucket minutes must divide 60")
    text = F.col(ts).cast("string")
    floored = F.floor(F.substring(text, 15, 2).cast("int") / minutes) * minutes
    return F.concat(F.substring(text, 1, 14), F.lpad(floored.cast("string"), 2, "0"), F.lit(":00"))


def incident_windows(
    logs: DataFrame,
    bucket_minutes: int = 10,
    min_requests: int = 20,
    error_pct: float = 10,
    sla_pct: float = 50,
    max_gap_minutes: int = 20,
) -> DataFrame:
    buckets = M.aggregate_requests(logs, time_bucket(bucket_minutes).alias("bucket"), sums=("n", "n_err", "n_sla"))
    n = F.col("n").cast("decimal(38,0)")
    degraded = buckets.where(
        (F.col("n") >= min_requests)
        & ((F.col("n_err").cast("decimal(38,0)") * 100 >= n * F.lit(Decimal(str(error_pct))))
           | (F.col("n_sla").cast("decimal(38,0)") * 100 >= n * F.lit(Decimal(str(sla_pct)))))
    ).withColumn("t", F.col("bucket").cast("timestamp_ntz"))
    # one row per degraded bucket: bounded by the period's length, not by traffic
    order = Window.orderBy("t")
    gap = elapsed_whole(60_000_000, F.lag("t").over(order), F.col("t"))
    marked = degraded.withColumn("new", F.coalesce(gap > max_gap_minutes, F.lit(True)))
    numbered = marked.withColumn(
        "incident", F.sum(F.col("new").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy("incident")
        .agg(
            F.min("t").alias("first_t"), F.max("t").alias("last_t"),
            F.count(F.lit(1)).cast("long").alias("degraded_buckets"),
            F.sum("n").alias("n"), F.sum("n_err").alias("n_err"), F.sum("n_sla").alias("n_sla"),
            F.max(F.struct((F.col("n_err") / F.col("n")).alias("r"), F.col("bucket"))).alias("peak"),
        )
        .select(
            minute_text(F.col("first_t")).alias("window_start"),
            minute_text(F.col("last_t") + F.expr(f"interval {bucket_minutes} minutes"))
            .alias("window_end"),
            "degraded_buckets", M.total_requests(),
            F.col("n_err").cast("long").alias("error_requests"),
            M.error_pct(), M.sla_pct(),
            F.col("peak.bucket").alias("peak_error_bucket"),
        )
        .orderBy("window_start")
    )
