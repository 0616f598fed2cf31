"""The analysis view of the request log.

One row per logged request, nothing filtered: the calendar date, a minute bucket as text,
the latency in seconds and 0/1 flags that average into the success, error, not-found and
SLA-breach rates. Times are wall-clock; no session time zone is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.config import SLA_MS
from reqlens.functions.times import minute_text


def minute_bucket(ts: str = "timestamp"):
    """The request minute as text, ``yyyy-MM-dd HH:mm:00``."""
    return minute_text(F.col(ts))


def _flag(cond):
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def clean_logs(logs: DataFrame) -> DataFrame:
    status = F.col("status")
    return logs.select(
        F.col("id"),
        F.col("endpoint"),
        status,
        F.col("timestamp"),
        F.to_date(F.col("timestamp")).alias("request_date"),
        minute_bucket().alias("minute_bucket"),
        (F.col("execution_time").cast("decimal(14,3)") / F.lit(1000)).cast("decimal(14,3)").alias("exec_sec"),
        F.col("rows_scanned"),
        F.col("joins_count"),
        _flag(status == 200).alias("is_success"),
        _flag(status == 500).alias("is_error"),
        _flag(status == 404).alias("is_not_found"),
        _flag(F.col("execution_time") > SLA_MS).alias("is_sla_breach"),
    )
