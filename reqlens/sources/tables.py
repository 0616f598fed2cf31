"""Schemas of the log store tables and readers for table snapshots.

A snapshot folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers project to the canonical schema so later stages see fixed types whatever the
writer used, and Spark still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYSTEM_LOGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("ip", T.StringType(), False),
    T.StructField("endpoint", T.StringType(), False),
    T.StructField("status", T.ShortType(), False),
    T.StructField("timestamp", T.TimestampNTZType(), False),
    T.StructField("execution_time", T.IntegerType(), False),
    T.StructField("rows_scanned", T.IntegerType(), True),
    T.StructField("joins_count", T.IntegerType(), True),
    T.StructField("etl_run_id", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampNTZType(), False),
])

SYSTEM_LOGS_ARCHIVE = T.StructType(
    list(SYSTEM_LOGS.fields) + [T.StructField("archived_at", T.TimestampNTZType(), False)]
)

ETL_METRICS = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("source_type", T.StringType(), False),
    T.StructField("total_rows", T.LongType(), False),
    T.StructField("inserted_rows", T.LongType(), False),
    T.StructField("rejected_rows", T.LongType(), False),
    T.StructField("load_time", T.TimestampNTZType(), False),
    T.StructField("notes", T.StringType(), True),
])

REJECTED_LOGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("etl_run_id", T.StringType(), False),
    T.StructField("source_type", T.StringType(), False),
    T.StructField("line_number", T.LongType(), False),
    T.StructField("reason", T.StringType(), False),
    T.StructField("raw_payload", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
])

ALERT_THRESHOLD_CONFIG = T.StructType([
    T.StructField("config_id", T.IntegerType(), False),
    T.StructField("metric_name", T.StringType(), False),
    T.StructField("threshold_value", T.DecimalType(10, 2), False),
    T.StructField("comparison_operator", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType(), True),
])

ALERTS = T.StructType([
    T.StructField("alert_id", T.LongType(), False),
    T.StructField("endpoint", T.StringType(), True),
    T.StructField("metric_name", T.StringType(), True),
    T.StructField("metric_value", T.DecimalType(10, 2), True),
    T.StructField("severity", T.StringType(), True),
    T.StructField("alert_time", T.TimestampNTZType(), True),
])

LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

LANDING_FILES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("content", T.StringType(), False),
])

FILE_PIECES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("piece_no", T.LongType(), False),
    T.StructField("text", T.StringType(), False),
    T.StructField("closed", T.BooleanType(), False),
    T.StructField("written_at", T.TimestampNTZType(), False),
])

# Rows that an import left out, as JSON, with the first rule that each one breaks.
REFUSED_ROWS = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rule", T.StringType(), False),
    T.StructField("row", T.StringType(), False),
])

# How far files that are still being written have been loaded, with a row for each step.
FILE_PROGRESS = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("last_line", T.LongType(), False),
    T.StructField("pieces_read", T.LongType(), False),
    T.StructField("complete", T.BooleanType(), False),
    T.StructField("inserted_rows", T.LongType(), False),
    T.StructField("rejected_rows", T.LongType(), False),
])

# Which landing file each load run read.
RUN_FILES = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
])

# Notifications waiting for a sender, one per alert episode.
ALERT_OUTBOX = T.StructType([
    T.StructField("metric_name", T.StringType(), True),
    T.StructField("endpoint", T.StringType(), True),
    T.StructField("opened_at", T.TimestampNTZType(), False),
    T.StructField("message", T.StringType(), False),
])

# The six tables of the log store, in creation order.
STORE_SCHEMAS: dict[str, T.StructType] = {
    "system_logs": SYSTEM_LOGS,
    "etl_metrics": ETL_METRICS,
    "rejected_logs": REJECTED_LOGS,
    "system_logs_archive": SYSTEM_LOGS_ARCHIVE,
    "alert_threshold_config": ALERT_THRESHOLD_CONFIG,
    "alerts": ALERTS,
}

SCHEMAS: dict[str, T.StructType] = {**STORE_SCHEMAS, "log_lines": LOG_LINES, "landing_files": LANDING_FILES}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` to ``schema``: same column order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a snapshot folder, conformed to its schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df
