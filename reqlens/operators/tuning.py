"""Tuning advice per endpoint, learned from the log rather than fixed thresholds.

For every endpoint with enough traffic the advisor fits latency against rows scanned and
joins by least squares (``ms ≈ a + b·rows + c·joins``). The fit needs only additive sums
(n, Σx, Σx², Σxy, …), so it is one distributed aggregate with map-side combining, however
hot an endpoint is. With the fit, the latency tail (approximate percentiles) and the
busiest hour's share of traffic, each endpoint gets the actions that apply:

* ``reduce_rows_scanned``: scanning explains at least a quarter of the mean latency;
  halving the rows read saves ``b · mean_rows / 2`` per request;
* ``reduce_joins``: joins explain at least a quarter; dropping one join saves ``c``;
* ``cap_tail_latency``: p99 is at least ten times p50 and over a second; bringing the
  slowest percent down to p95 saves ``(p99 − p95)`` on one request in a hundred;
* ``cache_hot_endpoint``: at least 5 % of all traffic and slower than the median
  endpoint; a half-effective cache saves half the excess;
* ``scale_for_peak_hour``: the busiest hour holds over twice its even share of traffic;
* ``no_action``: none of the above.

``est_saved_ms`` is the estimated total over the endpoint's logged requests, and
``priority`` compares it with the fleet's total latency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _measures(logs: DataFrame) -> DataFrame:
    """All that the advice needs of each endpoint, in one aggregate: means, variances and
    covariances of latency (``y``), rows (``1``) and joins (``2``), the tail, and the busiest hour."""
    y = F.col("execution_time").cast("double")
    x1 = F.coalesce(F.col("rows_scanned"), F.lit(0)).cast("double")
    x2 = F.coalesce(F.col("joins_count"), F.lit(0)).cast("double")
    hours = [F.count_if(F.hour("timestamp") == hour) for hour in range(24)]
    return logs.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"), F.sum("execution_time").alias("ms"),
        F.avg(y).alias("mean_ms"), F.avg(x1).alias("mean_rows"), F.avg(x2).alias("mean_joins"),
        F.var_pop(x1).alias("c11"), F.var_pop(x2).alias("c22"), F.covar_pop(x1, x2).alias("c12"),
        F.covar_pop(x1, y).alias("c1y"), F.covar_pop(x2, y).alias("c2y"), F.var_pop(y).alias("cyy"),
        F.percentile_approx("execution_time", [0.5, 0.95, 0.99], 1000).alias("q"),
        (F.array_max(F.array(*hours)) / F.count(F.lit(1))).alias("peak_hour_share"),
    )


def _fit(measures: DataFrame) -> DataFrame:
    c11, c22, c12, c1y, c2y = [F.col(c) for c in ("c11", "c22", "c12", "c1y", "c2y")]
    det = c11 * c22 - c12 * c12
    both = det > F.lit(1e-9) * (c11 * c22 + F.lit(1e-12))
    b1 = F.when(both, (c22 * c1y - c12 * c2y) / det).when(c11 > 0, c1y / c11).otherwise(F.lit(0.0))
    b2 = F.when(both, (c11 * c2y - c12 * c1y) / det).when((c22 > 0) & ~(c11 > 0), c2y / c22).otherwise(F.lit(0.0))
    return measures.withColumns({"b_rows": b1, "b_joins": b2}).withColumn(
        "r2", F.when(F.col("cyy") > 0, (F.col("b_rows") * c1y + F.col("b_joins") * c2y) / F.col("cyy"))
    )


def _action(name: Column | str, applies: Column, saved: Column, why: Column) -> Column:
    return F.when(applies, F.struct(F.lit(name).alias("action"), saved.cast("double").alias("saved"), why.alias("why")))


def performance_tuning_engine(logs: DataFrame, min_requests: int = 10) -> DataFrame:
    """One row per (endpoint, action), heaviest estimated saving first."""
    measures = _measures(logs)
    fit = _fit(measures).where(F.col("n") >= min_requests)
    fleet = measures.agg(F.sum("n").alias("n"), F.sum("ms").alias("ms"))
    fleet_n = fleet.select("n").scalar()
    fleet_ms = fleet.select("ms").scalar()
    median_mean = fit.agg(F.percentile_approx("mean_ms", 0.5, 1000)).scalar()
    # scalar subqueries become plain columns first: higher-order functions cannot hold them
    df = (fit.withColumn("fleet_n", fleet_n).withColumn("median_mean", median_mean).withColumn("fleet_ms", fleet_ms))
    fleet_n, median_mean, fleet_ms = F.col("fleet_n"), F.col("median_mean"), F.col("fleet_ms")

    n = F.col("n")
    p50, p95, p99 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    scan_ms = F.col("b_rows") * F.col("mean_rows")
    join_ms = F.col("b_joins") * F.col("mean_joins")
    share = n / fleet_n
    candidates = F.array(
        _action("reduce_rows_scanned", (F.col("b_rows") > 0) & (scan_ms >= F.col("mean_ms") * 0.25),
                scan_ms / 2 * n,
                F.format_string("scans explain %.0f%% of mean latency (%.2f ms per 1k rows)",
                                scan_ms / F.col("mean_ms") * 100, F.col("b_rows") * 1000)),
        _action("reduce_joins", (F.col("b_joins") > 0) & (join_ms >= F.col("mean_ms") * 0.25) & (F.col("mean_joins") >= 1),
                F.col("b_joins") * n,
                F.format_string("joins explain %.0f%% of mean latency (%.1f ms per join)",
                                join_ms / F.col("mean_ms") * 100, F.col("b_joins"))),
        _action("cap_tail_latency", (p99 >= p50 * 10) & (p99 > 1000),
                (p99 - p95) * n / 100,
                F.format_string("p99 %d ms is %.0fx p50 %d ms", p99, p99 / F.greatest(p50, F.lit(1)), p50)),
        _action("cache_hot_endpoint", (share >= 0.05) & (F.col("mean_ms") > median_mean),
                (F.col("mean_ms") - median_mean) / 2 * n,
                F.format_string("%.1f%% of all traffic at %.0f ms mean, above the %.0f ms median endpoint",
                                share * 100, F.col("mean_ms"), median_mean)),
        _action("scale_for_peak_hour", F.col("peak_hour_share") > 2 / 24, F.lit(0.0),
                F.format_string("busiest hour carries %.1f%% of traffic", F.col("peak_hour_share") * 100)),
    )
    exploded = df.select("*", F.explode(F.filter(candidates, lambda c: c.isNotNull())).alias("a"))
    none = df.where(F.size(F.filter(candidates, lambda c: c.isNotNull())) == 0).select(
        "*", F.struct(F.lit("no_action").alias("action"), F.lit(0.0).alias("saved"),
                      F.lit("latency is not explained by scans, joins, tail or load").alias("why")).alias("a"))
    actions = exploded.unionByName(none)
    saved = F.greatest(F.col("a.saved"), F.lit(0.0))
    priority = (
        F.when(saved >= fleet_ms * 0.01, "HIGH").when(saved >= fleet_ms * 0.001, "MEDIUM").otherwise("LOW")
    )
    return actions.select(
        "endpoint", n.cast("long").alias("total_requests"),
        F.round(F.col("mean_ms") / 1000, 3).alias("avg_execution_time_sec"),
        p50.cast("int").alias("p50_ms"), p95.cast("int").alias("p95_ms"), p99.cast("int").alias("p99_ms"),
        F.round(F.col("b_rows") * 1000, 3).alias("ms_per_1k_rows"), F.round(F.col("b_joins"), 3).alias("ms_per_join"),
        F.round(F.col("r2"), 3).alias("fit_r2"),
        F.col("a.action").alias("action"), F.col("a.why").alias("rationale"),
        F.round(saved).cast("long").alias("est_saved_ms"), priority.alias("priority"),
    ).orderBy(F.col("est_saved_ms").desc(), F.col("endpoint"), F.col("action"))
