"""Reports per API route: endpoints without their query strings and numeric ids.

Endpoints that hold ids are nearly as many as requests; their routes are few, so reports on
trends and service levels group by route. A request is one id: rows stored twice, or in both
the live log and the archive, count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.config import SLA_MS
from reqlens.functions.exact import pct
from reqlens.functions.times import ntz
from reqlens.operators.percentiles import percentiles_of_counts

RECENT = dt.timedelta(days=7)
BASELINE = dt.timedelta(days=28)  # before the recent period


def route(endpoint: str = "endpoint") -> Column:
    """The path up to its first ``?``, with each all-digit part replaced by ``{id}``."""
    path = F.substring_index(F.col(endpoint), "?", 1)
    return F.regexp_replace(path, "(?<![^/])[0-9]+(?![^/])", "{id}")


def _rise(recent: Column, baseline: Column) -> Column:
    """The two-proportion z score of a count's share in the recent period over its baseline."""
    n, m = F.col("recent_requests"), F.col("baseline_requests")
    both = recent + baseline
    share = both / (n + m)
    error = F.sqrt(share * (1 - share) * (1 / n + 1 / m))
    return F.when((both == 0) | (both == n + m), 0.0).otherwise((recent / n - baseline / m) / error)


def route_regressions(logs: DataFrame, as_of: dt.datetime, min_requests: int = 10, min_z: float = 3.0) -> DataFrame:
    """Routes whose error or SLA-breach share rose in the last week, tested against chance.

    The baseline is the four weeks before. Routes with fewer than ``min_requests`` in either
    period are left out; ``regressed`` marks a z score above ``min_z``.
    """
    time = F.col("timestamp")
    period = logs.where((time >= ntz(as_of - RECENT - BASELINE)) & (time < ntz(as_of)))
    requests = period.select(
        "id", route().alias("route"), (time >= ntz(as_of - RECENT)).alias("recent"),
        (F.col("status") == 500).alias("error"), (F.col("execution_time") > SLA_MS).alias("breach"),
    ).distinct()  # a row stored twice is equal in every column
    recent = F.col("recent")
    counted = requests.groupBy("route").agg(
        F.count_if(~recent).alias("baseline_requests"), F.count_if(recent).alias("recent_requests"),
        F.count_if(~recent & F.col("error")).alias("baseline_errors"), F.count_if(recent & F.col("error")).alias("recent_errors"),
        F.count_if(~recent & F.col("breach")).alias("baseline_breaches"), F.count_if(recent & F.col("breach")).alias("recent_breaches"),
    ).where((F.col("baseline_requests") >= min_requests) & (F.col("recent_requests") >= min_requests))

    def percent(count: str, period: str) -> Column:
        return F.col(f"{period}_{count}") * 100.0 / F.col(f"{period}_requests")

    return counted.select(
        "route", "baseline_requests", "recent_requests",
        percent("errors", "baseline").alias("baseline_error_rate_pct"),
        percent("errors", "recent").alias("recent_error_rate_pct"),
        _rise(F.col("recent_errors"), F.col("baseline_errors")).alias("error_z"),
        percent("breaches", "baseline").alias("baseline_sla_breach_rate_pct"),
        percent("breaches", "recent").alias("recent_sla_breach_rate_pct"),
        _rise(F.col("recent_breaches"), F.col("baseline_breaches")).alias("sla_breach_z"),
    ).withColumn("regressed", (F.col("error_z") > min_z) | (F.col("sla_breach_z") > min_z))


def monthly_sla_report(logs: DataFrame, archive: DataFrame) -> DataFrame:
    """Per month and route, and per month over all routes (``route`` null): volume, success
    and SLA-compliance shares, and the exact p95 and p99 latency.

    Archived requests count too, so retention does not change the report; where both tables
    hold an id, the live row's values count.
    """
    def requests(table: DataFrame, archived: bool) -> DataFrame:
        month = F.trunc(F.to_date("timestamp"), "month")
        return table.select(
            "id", F.struct(F.lit(archived), month.alias("month"), route().alias("route"), "status", "execution_time").alias("request")
        )

    stored = requests(logs, False).union(requests(archive, True))
    once = stored.groupBy("id").agg(F.min("request").alias("request")).select("request.*")
    # from here on one row per month, route and latency, not per request
    latencies = once.groupBy("month", "route", "execution_time").agg(
        F.count("*").alias("c"), F.count_if(F.col("status") == 200).alias("ok")
    )
    scopes = F.array(
        F.struct(F.lit(False).alias("all_routes"), F.col("route")), F.struct(F.lit(True).alias("all_routes"), F.lit("").alias("route"))
    )
    keys = ["month", "all_routes", "route"]
    counts = (
        latencies.select("month", F.explode(scopes).alias("scope"), "execution_time", "c", "ok")
        .groupBy("month", "scope.all_routes", "scope.route", "execution_time")
        .agg(F.sum("c").alias("c"), F.sum("ok").alias("ok"))
    )
    in_time = F.sum(F.when(F.col("execution_time") <= SLA_MS, F.col("c")).otherwise(0))
    shares = counts.groupBy(*keys).agg(F.sum("ok").alias("ok"), in_time.alias("in_time"))
    n = F.col("total_requests")
    return percentiles_of_counts(counts.drop("ok"), keys).join(shares, keys).select(
        "month", F.when(~F.col("all_routes"), F.col("route")).alias("route"), "total_requests",
        pct(F.col("ok"), n).alias("success_rate_pct"), pct(F.col("in_time"), n).alias("sla_compliance_pct"), "p95_ms", "p99_ms",
    )
