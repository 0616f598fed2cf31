"""Ingestion-side views of the log: who sends traffic, which loads repeat, how late rows land.

``client_traffic_summary`` ranks client addresses (a few hot addresses can carry much of
the traffic). ``duplicate_load_runs`` finds load runs whose rows are the same as another
run's, such as a file delivered twice under a second name: each run's content is reduced
to an order-independent fingerprint (row count plus two sums of 64-bit row hashes), an
additive aggregate that never gathers a run's rows in one place. ``ingestion_lateness``
measures, per load run, how far request times lag behind load times and how many lie in
the future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions.times import elapsed_whole
from reqlens.functions import measures as M
from reqlens.functions.exact import pct, round_ratio

CONTENT = ("ip", "endpoint", "status", "timestamp", "execution_time", "rows_scanned", "joins_count")


def client_traffic_summary(logs: DataFrame) -> DataFrame:
    """Per client address: volume, share of all requests, error rate, latency, breadth."""
    exprs = M.request_sums()
    sums = logs.groupBy("ip").agg(
        *[exprs[k].alias(k) for k in ("n", "ms", "n_err")],
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
    )
    # distinct (client, endpoint) pairs first, so a hot client's endpoints are counted
    # across all tasks rather than gathered in one
    breadth = logs.select("ip", "endpoint").distinct().groupBy("ip").agg(
        F.count(F.lit(1)).cast("long").alias("distinct_endpoints"))
    total = sums.agg(F.sum("n")).scalar()
    return (
        sums.join(breadth, "ip")
        .select(
            "ip", M.total_requests(), pct(F.col("n"), total).alias("request_share_pct"),
            M.error_pct(), M.avg_sec(), "distinct_endpoints", "first_seen", "last_seen",
        )
        .orderBy(F.col("total_requests").desc(), F.col("ip").asc())
    )


def _row_hashes() -> list:
    """Two independent hashes of a row's content, as exact decimals so their sums never
    overflow."""
    # hashes skip nulls, so where a null stands counts too
    cols = [x for c in CONTENT for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*cols).cast("decimal(20,0)"), F.hash(*cols).cast("decimal(20,0)")]


def duplicate_load_runs(logs: DataFrame) -> DataFrame:
    """Load runs whose rows equal another run's rows, as a multiset.

    One row per run in a group of two or more: ``run_id``, ``duplicate_of`` (the group's
    smallest run id), ``row_count`` and ``runs_in_group``.
    """
    h1, h2 = _row_hashes()
    prints = (
        logs.where(F.col("etl_run_id").isNotNull())
        .groupBy("etl_run_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            # sums of row hashes: additive, so map-side combined per run
            F.sum(h1).alias("f1"),
            F.sum(h2).alias("f2"),
        )
    )
    group = Window.partitionBy("row_count", "f1", "f2")
    return (
        prints.select(
            F.col("etl_run_id").alias("run_id"), "row_count",
            F.min("etl_run_id").over(group).alias("duplicate_of"),
            F.count(F.lit(1)).over(group).alias("runs_in_group"),
        )
        .where(F.col("runs_in_group") > 1)
        .select("run_id", "duplicate_of", F.col("row_count").cast("long"), F.col("runs_in_group").cast("long"))
        .orderBy("duplicate_of", "run_id")
    )


def ingestion_lateness(logs: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per load run (null for rows loaded outside a run): rows, rows logged more than
    ``late_after_hours`` before their load, rows dated after their load, and the largest
    lag in hours."""
    lag_s = elapsed_whole(1_000_000, F.col("timestamp"), F.col("ingested_at"))
    late = F.col("ingested_at") > F.col("timestamp") + F.expr(f"interval {int(late_after_hours)} hours")
    return (
        logs.groupBy(F.col("etl_run_id").alias("run_id"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_rows"),
            F.count_if(late).cast("long").alias("late_rows"),
            F.count_if(F.col("timestamp") > F.col("ingested_at")).cast("long").alias("future_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max(lag_s).alias("max_lag_s"),
        )
        .select(
            "run_id", "total_rows", "late_rows", "future_rows",
            pct(F.col("late_rows"), F.col("total_rows")).alias("late_pct"),
            pct(F.col("future_rows"), F.col("total_rows")).alias("future_pct"),
            round_ratio(F.col("max_lag_s"), F.lit(3600), 2).alias("max_lag_hours"),
            "first_ingested_at",
        )
        .orderBy(F.col("first_ingested_at").asc(), F.col("run_id").asc_nulls_first())
    )
