"""Health-check metrics, threshold alerts and their cooldown.

The health check measures the last 60 minutes of traffic and turns four fixed rules into
data: one candidate row per rule that fires, on the rounded measures. A candidate is
suppressed when the same metric already alerted in the last ten minutes. The time filter
reaches the Parquet scan, so only the recent slice of the log is read.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqlens.config import DEFAULT_AS_OF
from reqlens.functions import measures as M
from reqlens.functions.times import elapsed_micros, ntz

WINDOW = dt.timedelta(minutes=60)
COOLDOWN = dt.timedelta(minutes=10)

# The rules of the health check: metric, threshold on the rounded value, severity.
RULES = (
    ("error_rate_pct", Decimal("5"), "HIGH"),
    ("avg_execution_time_sec", Decimal("1"), "HIGH"),
    ("sla_breach_rate_pct", Decimal("10"), "MEDIUM"),
)
NO_TRAFFIC = "no_traffic_last_60m"


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def _metric_columns() -> list[Column]:
    return [
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_requests"),
        _zero_if_null(M.error_pct()).alias("error_rate_pct"),
        _zero_if_null(M.avg_sec()).alias("avg_execution_time_sec"),
        _zero_if_null(M.sla_pct()).alias("sla_breach_rate_pct"),
    ]


def window_metrics(sums: DataFrame) -> DataFrame:
    """Rounded window measures from request sums; 0 when the window is empty."""
    return sums.select(*_metric_columns())


def health_window_metrics(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Traffic over ``timestamp ≥ as_of − 60 min``, with no upper bound."""
    recent = logs.where(F.col("timestamp") >= ntz(as_of - WINDOW))
    return window_metrics(M.aggregate_requests(recent, sums=("n", "ms", "n_err", "n_sla")))


def fired_rules(metrics: DataFrame) -> DataFrame:
    """One row per rule that fires: ``metric_name``, ``metric_value`` (2 places), ``severity``."""
    return (
        metrics.select(F.explode(F.array(*_fired_structs())).alias("c"))
        .where(F.col("c.fires"))
        .select("c.metric_name", "c.metric_value", "c.severity")
    )


def recent_alerts(alerts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Metrics that alerted at or after ``as_of − 10 min``; a null time never counts."""
    return alerts.where(F.col("alert_time") >= ntz(as_of - COOLDOWN)).select("metric_name").distinct()


def alert_candidates(logs: DataFrame, alerts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The alerts a health check at ``as_of`` would raise, after the cooldown; nothing is written."""
    fired = fired_rules(health_window_metrics(logs, as_of))
    kept = fired.join(recent_alerts(alerts, as_of), "metric_name", "left_anti")
    return kept.select(
        F.lit(None).cast("string").alias("endpoint"), "metric_name", "metric_value", "severity",
    )


# Rules stored in alert_threshold_config.

_OPERATORS = {
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "=": lambda a, b: a == b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
}


def configured_alert_rules(logs: DataFrame, config: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored rules that fire on the last 60 minutes; unknown metrics or operators never fire.

    The measured side is exactly four rows, so it is broadcast to the rules.
    """
    m = health_window_metrics(logs, as_of)
    measures = m.select(F.explode(F.array(
        F.struct(F.lit("total_requests_60m").alias("metric_name"), F.col("total_requests").cast("decimal(20,3)").alias("v")),
        F.struct(F.lit("error_rate_pct").alias("metric_name"), F.col("error_rate_pct").cast("decimal(20,3)").alias("v")),
        F.struct(F.lit("avg_execution_time_sec").alias("metric_name"),
                 F.col("avg_execution_time_sec").cast("decimal(20,3)").alias("v")),
        F.struct(F.lit("sla_breach_rate_pct").alias("metric_name"), F.col("sla_breach_rate_pct").cast("decimal(20,3)").alias("v")),
    )).alias("m")).select("m.metric_name", "m.v")
    joined = config.join(F.broadcast(measures), "metric_name")
    v, t, op = F.col("v"), F.col("threshold_value").cast("decimal(20,3)"), F.col("comparison_operator")
    fires = None
    for symbol, test in _OPERATORS.items():
        branch = (op == symbol) & test(v, t)
        fires = branch if fires is None else fires | branch
    return (
        joined.where(fires)
        .select("config_id", "metric_name", "comparison_operator", "threshold_value",
                F.col("v").cast("double").alias("metric_value"))
        .orderBy("config_id")
    )


# Replay of the health check over history.

REPLAY_START = dt.datetime(2025, 8, 1, 0, 10, 0)
REPLAY_END = dt.datetime(2026, 1, 1, 0, 0, 0)
STEP = dt.timedelta(minutes=10)


def alert_history_replay(
    spark: SparkSession,
    logs: DataFrame,
    start: dt.datetime = REPLAY_START,
    end: dt.datetime = REPLAY_END,
) -> DataFrame:
    """Alerts a health check every ten minutes from ``start`` to ``end`` would have raised.

    At each step t the window is ``t − 60 min ≤ timestamp < t``. Rows are counted once per
    ten-minute slot; each slot's sums then feed the six steps whose window covers it, so
    the data is scanned once however many steps there are. A metric emitted at step t
    suppresses it at t + 10 min, so within a run of consecutive firing steps every other
    step emits, which a gaps-and-islands window over the (small) step grid expresses.
    """
    step_s = int(STEP.total_seconds())
    width = int(WINDOW / STEP)
    origin = start - STEP
    steps = int((end - start) / STEP)
    step_us = step_s * 1_000_000
    # floor division of the microseconds since origin, shifted so the dividend is positive
    slot = F.call_function(
        "div", elapsed_micros(ntz(origin), F.col("timestamp")) + F.lit(width * step_us), F.lit(step_us)
    ) - F.lit(width)
    in_span = (F.col("timestamp") >= ntz(origin - WINDOW + STEP)) & (F.col("timestamp") < ntz(end))
    slot_sums = M.aggregate_requests(logs.where(in_span), slot.alias("slot"), sums=("n", "ms", "n_err", "n_sla"))
    # slot j covers [origin + j·step, origin + (j+1)·step) and is seen by steps j .. j + width − 1
    spread = slot_sums.select(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("d"), "n", "ms", "n_err", "n_sla"
    ).withColumn("k", F.col("slot") + F.col("d"))
    step_sums = spread.groupBy("k").agg(*[F.sum(c).alias(c) for c in ("n", "ms", "n_err", "n_sla")])
    grid = spark.range(0, steps + 1).select(F.col("id").alias("k"))
    metrics = grid.join(step_sums, "k", "left").select("k", *_metric_columns())
    fired = metrics.select("k", F.explode(F.array(*_fired_structs())).alias("c")).where(F.col("c.fires")).select(
        "k", "c.metric_name", "c.metric_value", "c.severity"
    )
    by_metric = Window.partitionBy("metric_name").orderBy("k")
    islands = fired.withColumn("island", F.col("k") - F.row_number().over(by_metric))
    first = Window.partitionBy("metric_name", "island")
    emitted = islands.withColumn("run_pos", F.col("k") - F.min("k").over(first)).where(F.col("run_pos") % 2 == 0)
    return (
        emitted.select(
            F.timestamp_add("MINUTE", F.col("k") * int(STEP.total_seconds() // 60), ntz(start)).alias("alert_time"),
            "metric_name", "metric_value", "severity",
        )
        .orderBy("alert_time", "metric_name")
    )


def _fired_structs() -> list[Column]:
    """The four rules as structs (metric_name, fires, metric_value, severity).

    No traffic fires only the no-traffic rule; the mean latency alert carries the
    three-place mean rounded again to two places.
    """
    n = F.col("total_requests")
    err = F.col("error_rate_pct").cast("decimal(10,2)")
    avg = F.col("avg_execution_time_sec").cast("decimal(10,3)")
    sla = F.col("sla_breach_rate_pct").cast("decimal(10,2)")
    value = {"error_rate_pct": err, "avg_execution_time_sec": F.round(avg, 2), "sla_breach_rate_pct": sla}
    measured = {"error_rate_pct": err, "avg_execution_time_sec": avg, "sla_breach_rate_pct": sla}
    return [
        F.struct(F.lit(NO_TRAFFIC).alias("metric_name"), (n == 0).alias("fires"),
                 F.lit(Decimal("0.00")).cast("decimal(10,2)").alias("metric_value"), F.lit("INFO").alias("severity"))
    ] + [
        F.struct(F.lit(name).alias("metric_name"), ((n > 0) & (measured[name] > F.lit(limit))).alias("fires"),
                 value[name].cast("decimal(10,2)").alias("metric_value"), F.lit(severity).alias("severity"))
        for name, limit, severity in RULES
    ]
