"""Rule-based diagnostics: evidence rows, verdict ladders and recommended fixes.

A ladder is an ordered list of (condition, labels); the first condition that holds picks
the labels. Conditions test the unrounded measures exactly, by integer
cross-multiplication, while the reported figures are rounded. Where a report has several
verdict columns, each column has its own ladder, as the rules are stated separately.
Reports that only need per-endpoint, per-hour or global sums also accept a
``request_rollup`` (``rolled=True``), so a refresh of all reports scans the log once for
them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.config import DEFAULT_AS_OF
from reqlens.functions import measures as M
from reqlens.functions.exact import ms_to_seconds, pct, round_ratio
from reqlens.functions.times import elapsed_whole, ntz
from reqlens.operators.clean import minute_bucket


def _ladder(branches: list[tuple[Column, tuple[str, ...]]], default: tuple[str, ...], names: tuple[str, ...]) -> list[Column]:
    """One label column per name, all chosen by the same first-matching branch."""
    return [
        M.first_match([(cond, labels[i]) for cond, labels in branches], default[i]).alias(name)
        for i, name in enumerate(names)
    ]


# Evidence rows: the heaviest individual requests, labelled with a fix.

def _evidence(rows: DataFrame, order: list[Column], limit: int, labels: tuple[str, str, str]) -> DataFrame:
    problem, cause, fix = labels
    return (
        rows.orderBy(*order, F.col("id").asc())
        .limit(limit)
        .select(
            "id", "endpoint", "status", "timestamp",
            ms_to_seconds(F.col("execution_time")).alias("execution_time_sec"),
            "rows_scanned", "joins_count",
            F.lit(problem).alias("problem"), F.lit(cause).alias("cause"), F.lit(fix).alias("recommended_solution"),
        )
    )


def slow_query_evidence(logs: DataFrame, limit: int = 200, min_ms: int = 5000) -> DataFrame:
    return _evidence(
        logs.where(F.col("execution_time") > min_ms),
        [F.col("execution_time").desc()], limit,
        ("Slow query", "High execution time", "Rewrite query, optimize endpoint logic, and add caching"),
    )


def high_load_evidence(logs: DataFrame, limit: int = 200, min_rows: int = 5000) -> DataFrame:
    return _evidence(
        logs.where(F.col("rows_scanned") >= min_rows),
        [F.col("rows_scanned").desc(), F.col("execution_time").desc()], limit,
        ("High load query", "rows_scanned high", "Add index and tighten WHERE filters"),
    )


def join_heavy_evidence(logs: DataFrame, limit: int = 200, min_joins: int = 2) -> DataFrame:
    return _evidence(
        logs.where(F.col("joins_count") > min_joins),
        [F.col("joins_count").desc(), F.col("execution_time").desc()], limit,
        ("Complex query", "joins_count > 2", "Reduce joins and pre-aggregate intermediate data"),
    )


# Trends and system verdicts.

def recent_daily_trend(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per date over the last ``days`` days; here the error rate counts every status ≥ 400.

    The window has no upper bound, so future-dated rows count.
    """
    since = as_of - dt.timedelta(days=days)
    return (
        M.aggregate_requests(
            logs.where(F.col("timestamp") >= ntz(since)),
            F.to_date("timestamp").alias("request_date"), sums=("n", "ms", "n_4xx5xx", "n_sla"),
        )
        .select("request_date", M.total_requests(), M.avg_sec(), M.error_pct("n_4xx5xx"), M.sla_pct())
        .orderBy("request_date")
    )


def system_problem_summary(logs: DataFrame, rolled: bool = False) -> DataFrame:
    sums = M.aggregate_requests(logs, sums=("n", "ms", "n_err", "n_sla"), rolled=rolled)
    verdict = _ladder(
        [
            (M.rate_at_least("n_sla", 40), ("High SLA breach rate", "HIGH",
                                            "Add index on heavy filters, reduce join complexity, tune slow endpoints first")),
            (M.rate_at_least("n_sla", 20), ("Moderate SLA breach rate", "MEDIUM",
                                            "Review top slow endpoints, optimize query plans, add targeted caching")),
        ],
        ("SLA mostly stable", "LOW", "Continue monitoring and keep current tuning baseline"),
        ("problem_statement", "impact_level", "recommended_solution"),
    )
    return sums.select(F.lit("system_overview").alias("scope"), *verdict, M.avg_sec(), M.error_pct(), M.sla_pct())


def alert_severity_classes(logs: DataFrame) -> DataFrame:
    ms = F.col("execution_time")
    severity = F.when(ms > 5000, "HIGH").when(ms >= 3000, "MEDIUM").otherwise("NORMAL").alias("alert_severity")
    return (
        M.aggregate_requests(logs, severity, sums=("n", "ms", "max_ms"))
        .select("alert_severity", F.col("n").cast("long").alias("request_count"), M.avg_sec(), M.max_sec())
        .orderBy(F.col("request_count").desc(), F.col("alert_severity").asc())
    )


# Per endpoint.

def high_error_endpoints(logs: DataFrame, limit: int = 20, min_requests: int = 10, rolled: bool = False) -> DataFrame:
    sums = M.aggregate_requests(logs, "endpoint", sums=("n", "ms", "n_err"), rolled=rolled)
    cause = _ladder(
        [
            (M.rate_at_least("n_err", 10), ("Error handling issue",
                                            "Inspect app logs, retries, and upstream dependency failures")),
            (M.mean_sec_at_least(0.60), ("Latency + reliability issue",
                                         "Optimize endpoint queries and add timeout-safe fallback")),
        ],
        ("Stable error profile", "No urgent fix needed"),
        ("root_cause", "recommended_fix"),
    )
    return (
        sums.where((F.col("n") >= min_requests) & (M.rate_at_least("n_err", 5) | M.mean_sec_at_least(0.60)))
        .select("endpoint", M.total_requests(), M.error_pct(), M.avg_sec(), *cause)
        .orderBy(F.col("error_rate_pct").desc(), F.col("avg_execution_time_sec").desc(), F.col("endpoint").asc())
        .limit(limit)
    )


def endpoint_action_matrix(logs: DataFrame, min_requests: int = 10, rolled: bool = False) -> DataFrame:
    sums = M.aggregate_requests(logs, "endpoint", sums=("n", "ms", "max_ms", "n_err", "n_sla"), rolled=rolled)
    high_err = M.rate_at_least("n_err", 8)
    high_sla = M.rate_at_least("n_sla", 35)
    problem, fix = _ladder(
        [
            (high_err, ("High error endpoint", "Check app logs and retries; review error-prone code paths")),
            (high_sla, ("High SLA breach endpoint", "Add index on endpoint/time filters; reduce expensive joins and scans")),
            (M.mean_sec_at_least(0.60), ("Slow endpoint", "Optimize SQL and API logic; add caching for hot endpoint")),
        ],
        ("Endpoint stable", "No immediate action needed"),
        ("problem_statement", "recommended_solution"),
    )
    impact = M.first_match([(high_err | high_sla, "HIGH"), (M.mean_sec_at_least(0.45), "MEDIUM")], "LOW")
    return (
        sums.where(F.col("n") >= min_requests)
        .select("endpoint", M.total_requests(), M.avg_sec(), M.max_sec(), M.error_pct(), M.sla_pct(),
                problem, impact.alias("impact_level"), fix)
        .orderBy(F.col("impact_level").desc(), F.col("avg_execution_time_sec").desc(),
                 F.col("total_requests").desc(), F.col("endpoint").asc())
    )


def hourly_bottlenecks(logs: DataFrame, rolled: bool = False) -> DataFrame:
    sums = M.aggregate_requests(logs, M.hour_key(rolled), sums=("n", "ms", "n_err"), rolled=rolled)
    verdict = _ladder(
        [
            ((F.col("n") >= 1000) & M.mean_sec_at_least(0.50),
             ("Peak-hour overload", "HIGH", "Scale resources in this hour window; pre-warm cache and optimize heavy queries")),
            (M.rate_at_least("n_err", 8),
             ("Error spike hour", "MEDIUM", "Inspect deployment/incident logs for this hour and stabilize failing dependencies")),
        ],
        ("Normal hour", "LOW", "No special hour-level action required"),
        ("problem_statement", "impact_level", "recommended_solution"),
    )
    return (
        sums.select("hour_of_day", M.total_requests(), M.avg_sec(), M.error_pct(), *verdict)
        .orderBy(F.col("impact_level").desc(), F.col("total_requests").desc(), F.col("hour_of_day").asc())
    )


def heavy_minute_buckets(logs: DataFrame, limit: int = 120, min_requests: int = 20) -> DataFrame:
    sums = M.aggregate_requests(logs, minute_bucket().alias("minute_bucket"), sums=("n", "ms", "n_err"))
    cause = _ladder(
        [
            ((F.col("n") >= 50) & M.mean_sec_at_least(0.60),
             ("Traffic burst causing latency", "Scale resources and cache hot endpoints for this time window")),
            (M.rate_at_least("n_err", 8),
             ("Error spike in minute bucket", "Investigate deployment logs and dependency health for this period")),
        ],
        ("Normal minute bucket", "No immediate fix needed"),
        ("root_cause", "recommended_fix"),
    )
    return (
        sums.where(F.col("n") >= min_requests)
        .orderBy(F.col("minute_bucket").desc())
        .limit(limit)
        .select("minute_bucket", F.col("n").cast("long").alias("requests_per_minute"), M.avg_sec(), M.error_pct(), *cause)
    )


def query_complexity(logs: DataFrame, min_requests: int = 10, rolled: bool = False) -> DataFrame:
    sums = M.aggregate_requests(logs, "endpoint", sums=("n", "ms", "rows_sum", "joins_sum"), rolled=rolled)
    scan_heavy = M.mean_at_least("rows_sum", 5000)
    join_heavy = M.mean_at_least("joins_sum", 5)
    problem, fix = _ladder(
        [
            (scan_heavy, ("High table scan pressure", "Add selective indexes, avoid SELECT *, and tighten WHERE filters")),
            (join_heavy, ("Join-heavy query pattern", "Reduce joins, denormalize hot paths, or pre-aggregate intermediate results")),
        ],
        ("Query complexity acceptable", "No complexity action needed now"),
        ("problem_statement", "recommended_solution"),
    )
    impact = M.first_match(
        [(scan_heavy | join_heavy, "HIGH"), (M.mean_at_least("rows_sum", 2000) | M.mean_at_least("joins_sum", 3), "MEDIUM")],
        "LOW",
    )
    return (
        sums.where(F.col("n") >= min_requests)
        .select("endpoint", F.col("n").cast("long").alias("sampled_requests"), M.avg_sec(), M.avg_rows(), M.avg_joins(),
                problem, impact.alias("impact_level"), fix)
        .orderBy(F.col("impact_level").desc(), F.col("avg_rows_scanned").desc(), F.col("avg_joins_count").desc(),
                 F.col("endpoint").asc())
    )


def endpoint_root_cause(logs: DataFrame, min_requests: int = 10, rolled: bool = False) -> DataFrame:
    sums = M.aggregate_requests(logs, "endpoint", sums=("n", "ms", "rows_sum", "joins_sum"), rolled=rolled)
    slow = M.mean_sec_above(5)
    scan_heavy = M.mean_at_least("rows_sum", 5000)
    join_heavy = M.mean_above("joins_sum", 2)
    problem, cause = _ladder(
        [
            (slow, ("Slow query", "High execution time")),
            (scan_heavy, ("High load", "rows_scanned high")),
            (join_heavy, ("Complex query", "joins_count > 2")),
        ],
        ("No critical issue", "Stable behavior"),
        ("problem", "cause"),
    )
    fix = M.first_match(
        [
            (scan_heavy, "Create selective indexes on endpoint/timestamp/status filters"),
            (join_heavy, "Simplify join path and pre-aggregate heavy transformations"),
            (slow, "Refactor expensive SQL and optimize endpoint logic"),
        ],
        "Continue monitoring baseline behavior",
    ).alias("recommended_solution")
    qualifies = (F.col("n") >= min_requests) & (M.mean_sec_above(3) | M.mean_at_least("rows_sum", 2000) | join_heavy)
    return (
        sums.where(qualifies)
        .select("endpoint", M.total_requests(), M.avg_sec(), M.avg_rows(), M.avg_joins(), problem, cause, fix)
        .orderBy(F.col("avg_execution_time_sec").desc(), F.col("avg_rows_scanned").desc(),
                 F.col("avg_joins_count").desc(), F.col("endpoint").asc())
    )


# Load quality.

def rejection_actions(rejected: DataFrame) -> DataFrame:
    """Rejects per reason with their share of all rejects and a source-side fix.

    The total is a scalar subquery over the per-reason counts, so however many distinct
    reasons there are, no task ever holds them all.
    """
    counts = rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    share_num = F.col("n").cast("decimal(38,0)") * 100
    total_d = total.cast("decimal(38,0)")
    impact = M.first_match([(share_num >= total_d * 30, "HIGH"), (share_num >= total_d * 15, "MEDIUM")], "LOW")
    reason = F.lower(F.col("reason"))
    fix = M.first_match(
        [
            (reason.contains("status"), "Fix status mapping and add strict API contract validation"),
            (reason.contains("execution"), "Clamp invalid latency values and validate execution_time at source"),
            (reason.contains("endpoint"), "Validate endpoint format and block blanks before insert"),
        ],
        "Review rejection sample payloads and add source-side validation rules",
    )
    return (
        counts.select(
            "reason", F.col("n").cast("long").alias("rejected_count"),
            pct(F.col("n"), total).alias("rejected_share_pct"),
            impact.alias("impact_level"), fix.alias("recommended_solution"),
        )
        .orderBy(F.col("rejected_count").desc(), F.col("reason").asc())
    )


def etl_delay_status(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    last = runs.agg(F.max("load_time").alias("last_etl_run_time"))
    delay = elapsed_whole(60_000_000, F.col("last_etl_run_time"), ntz(as_of))
    status = (
        F.when(F.col("last_etl_run_time").isNull(), F.struct(F.lit("NO_RUN_HISTORY").alias("s"), F.lit("Run simulator/ETL to generate fresh data").alias("f")))
        .when(delay <= 15, F.struct(F.lit("HEALTHY").alias("s"), F.lit("No action needed").alias("f")))
        .when(delay <= 60, F.struct(F.lit("DELAYED").alias("s"), F.lit("Check ingestion scheduler and DB write backlog").alias("f")))
        .otherwise(F.struct(F.lit("CRITICAL_DELAY").alias("s"),
                            F.lit("Escalate incident, restart ingestion job, and validate source availability").alias("f")))
    )
    return last.select(
        F.col("last_etl_run_time"), delay.cast("long").alias("etl_delay_minutes"),
        status.getField("s").alias("pipeline_status"), status.getField("f").alias("recommended_fix"),
    )


def etl_run_quality(runs: DataFrame) -> DataFrame:
    return (
        runs.select(
            "run_id", "source_type", "total_rows", "inserted_rows", "rejected_rows",
            pct(F.col("inserted_rows"), F.col("total_rows")).alias("inserted_pct"),
            pct(F.col("rejected_rows"), F.col("total_rows")).alias("rejected_pct"),
            "load_time",
        )
        .orderBy(F.col("load_time").desc(), F.col("run_id").asc())
    )


def etl_freshness(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    seconds = elapsed_whole(1_000_000, F.max("load_time"), ntz(as_of))
    return runs.agg(round_ratio(seconds, F.lit(60), 2).alias("minutes_since_last_load"))
