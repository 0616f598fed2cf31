"""Latency percentiles, exact and approximate.

The exact p-quantile of a group of n rows is its ⌈p·n⌉-th smallest execution time. It is
found from counts, never by sorting rows:

1. count rows per (group, execution_time); map-side combining collapses a hot group to
   one row per distinct value and partition;
2. roll the counts up into coarse bins of 1024 ms and take running totals over the bins
   of each group, which locates the bin holding each target rank;
3. take running totals over the distinct values of only those bins.

No task ever holds more than one group's bins or one bin's distinct values, however many
rows a group has.

The approximate variant uses Spark's ``percentile_approx`` sketch, whose buffer per group
is bounded by its accuracy rather than by the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quantiles reported, as (column, numerator, denominator) of the fraction p.
QUANTILES = (("p50_ms", 50, 100), ("p95_ms", 95, 100), ("p99_ms", 99, 100))

_BIN_BITS = 10


def exact_percentiles(logs: DataFrame, keys: list[str], value: str = "execution_time") -> DataFrame:
    """Per group of ``keys``: ``total_requests`` and the exact p50, p95, p99 of ``value``."""
    return percentiles_of_counts(logs.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c")), keys, value)


def percentiles_of_counts(hist: DataFrame, keys: list[str], value: str = "execution_time") -> DataFrame:
    """``exact_percentiles`` of rows already counted: ``hist`` has ``c`` rows per key and value."""
    # a bin is never null, so that the join below adds no filter to one of its sides and both
    # read the same shuffled counts
    hist = hist.withColumn("bin", F.coalesce(F.shiftright(F.col(value), _BIN_BITS), F.lit(-1)))

    bins = hist.groupBy(*keys, "bin").agg(F.sum("c").alias("bc"))
    by_group = Window.partitionBy(*keys)
    before_bin = by_group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(
        *keys, "bin", "bc",
        F.coalesce(F.sum("bc").over(before_bin), F.lit(0)).alias("before"),
        F.sum("bc").over(by_group).alias("n"),
    )
    ranks = F.array(*[
        F.struct(F.lit(name).alias("q"),
                 F.call_function("div", F.col("n") * num + (den - 1), F.lit(den)).alias("r"))
        for name, num, den in QUANTILES
    ])
    targets = (
        bins.select(*keys, "bin", "before", "bc", "n", F.explode(ranks).alias("t"))
        .select(*keys, "bin", "before", "bc", "n", "t.q", "t.r")
        .where((F.col("before") < F.col("r")) & (F.col("r") <= F.col("before") + F.col("bc")))
        .drop("bc")
    )

    in_bin = Window.partitionBy(*keys, "q").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        hist.join(targets, [*keys, "bin"])
        .withColumn("cum", F.col("before") + F.sum("c").over(in_bin))
        .where((F.col("cum") >= F.col("r")) & (F.col("cum") - F.col("c") < F.col("r")))
    )
    # every group has a target row per quantile, each carrying the group's row count
    return picked.groupBy(*keys).agg(
        F.max("n").cast("long").alias("total_requests"),
        *[F.max(F.when(F.col("q") == name, F.col(value))).cast("int").alias(name) for name, _, _ in QUANTILES],
    )


def latency_percentiles(logs: DataFrame) -> DataFrame:
    """One row over all requests; the quantiles are null when there are none."""
    keyed = logs.select(F.lit(0).alias("_all"), "execution_time")
    per = exact_percentiles(keyed, ["_all"]).drop("total_requests")
    # the global count always yields one row, even over no requests
    total = logs.agg(F.count(F.lit(1)).cast("long").alias("total_requests")).withColumn("_all", F.lit(0))
    return total.join(per, "_all", "left").select("total_requests", *[q for q, _, _ in QUANTILES])


def endpoint_latency_percentiles(logs: DataFrame) -> DataFrame:
    return exact_percentiles(logs, ["endpoint"]).orderBy("endpoint")


def approx_endpoint_latency_percentiles(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per endpoint p50, p95, p99 with rank error at most ``n / accuracy``."""
    qs = F.percentile_approx("execution_time", [num / den for _, num, den in QUANTILES], accuracy)
    return (
        logs.groupBy("endpoint")
        .agg(F.count(F.lit(1)).cast("long").alias("total_requests"), qs.alias("q"))
        .select("endpoint", "total_requests",
                *[F.col("q")[i].cast("int").alias(name) for i, (name, _, _) in enumerate(QUANTILES)])
        .orderBy("endpoint")
    )
