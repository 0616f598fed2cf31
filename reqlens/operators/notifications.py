"""Alert episodes: one notification for a run of repeated alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions.times import ntz

QUIET = dt.timedelta(minutes=60)  # a longer silence ends an episode


def alert_episodes(alerts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per episode: alerts of one metric and endpoint, each at most an hour after the last.

    Alerts without a time, or later than ``as_of``, do not count. ``message`` is a line of text
    for a reader.
    """
    time = F.col("alert_time")
    # alerts of one clock hour always belong together, so only hours are put in order
    hours = alerts.where(time <= ntz(as_of)).groupBy(
        "metric_name", "endpoint", F.substring(time.cast("string"), 1, 13).alias("hour")
    ).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("n"), F.max("metric_value").alias("peak"))
    ordered = Window.partitionBy("metric_name", "endpoint").orderBy("hour")
    starts = F.col("first") > F.lag("last").over(ordered) + F.lit(QUIET)
    marked = hours.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
    episodes = (
        marked.withColumn("episode", F.sum("starts").over(ordered))
        .groupBy("metric_name", "endpoint", "episode")
        .agg(
            F.min("first").alias("opened_at"), F.max("last").alias("last_at"), F.sum("n").alias("alert_count"),
            F.max("peak").cast("decimal(10,2)").alias("peak_value"),
        )
    )
    message = F.concat(
        F.coalesce("metric_name", F.lit("unnamed metric")),
        F.coalesce(F.concat(F.lit(" on "), F.col("endpoint")), F.lit("")),
        F.lit(" peaked at "), F.coalesce(F.col("peak_value").cast("string"), F.lit("an unknown value")),
        F.lit(", first alert "), F.col("opened_at").cast("string"),
    )
    return episodes.select(
        "metric_name", "endpoint", "opened_at", "last_at", "alert_count", "peak_value",
        (F.col("last_at") >= ntz(as_of - QUIET)).alias("still_open"),
        F.regexp_replace(message, "[\\r\\n]+", " ").alias("message"),
    )


def unannounced(episodes: DataFrame, outbox: DataFrame) -> DataFrame:
    """Episodes that no notification in ``outbox`` covers.

    A notification covers an episode if it opened within it, so an episode that goes on, or
    gains an earlier alert that came late, is not announced again.
    """
    sent = outbox.select(F.col("metric_name").alias("m"), F.col("endpoint").alias("e"), F.col("opened_at").alias("sent_opened_at"))
    covered = (
        F.col("metric_name").eqNullSafe(F.col("m")) & F.col("endpoint").eqNullSafe(F.col("e"))
        & F.col("sent_opened_at").between(F.col("opened_at"), F.col("last_at"))
    )
    return episodes.join(sent, covered, "left_anti")
