"""Structured Streaming jobs: per-minute traffic and continuous CSV ingestion.

Both write through the log store from ``foreachBatch``. Each micro-batch lands in one
store commit that also records the batch id; a batch replayed after a restart finds its
id already committed and is skipped, and Spark's checkpoint restores the source offsets
and aggregation state. Together a restart neither loses nor double-counts rows.

Minute traffic keeps no watermark: a row counts in its minute however late it arrives,
so the aggregation state holds one small row per minute seen (bounded by the time span,
not by traffic). Large deployments should use the RocksDB state store provider.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reqlens.functions.exact import pct, seconds_from_ms
from reqlens.operators.clean import minute_bucket
from reqlens.plans.ingest import load_files, load_result_rows
from reqlens.sources.store import LogStore, scratch_root, stage_store
from reqlens.sources.tables import LOG_LINES, SYSTEM_LOGS

MINUTE_TABLE = "minute_traffic_updates"


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``path`` (a folder, or a file's glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not path.endswith("/") and path.endswith(".parquet"):
        # a single-file dataset: watch its folder through a glob that matches just it
        folder, name = os.path.split(path)
        return reader.option("basePath", folder).parquet(os.path.join(folder, name[:-1] + "[" + name[-1] + "]"))
    return reader.parquet(path)


def new_checkpoint(spark: SparkSession, name: str) -> str:
    return os.path.join(scratch_root(spark), f"reqlens-stream-{name}-{uuid.uuid4().hex}")


# Per-minute traffic.

def minute_sums(logs: DataFrame) -> DataFrame:
    """Running request count, latency sum and error count per minute of a log stream."""
    return logs.groupBy(minute_bucket().alias("minute_bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("execution_time").cast("long")).alias("ms"),
        F.sum(F.when(F.col("status") == 500, 1).otherwise(0)).alias("n_err"),
    )


def start_minute_traffic(
    store: LogStore, logs: DataFrame, checkpoint: str, stream: str = "minute_traffic", available_now: bool = True
) -> StreamingQuery:
    """Keep per-minute traffic current in ``store`` while ``logs`` (a stream) arrives.

    A new checkpoint reads the stream's source from its beginning, so its first micro-batch
    replaces what an earlier checkpoint had counted. Update mode emits the new totals of each minute a micro-batch touched; they are
    appended with the batch id, and readers take each minute's latest totals.
    """

    progress = f"{stream}|{checkpoint}"  # batch numbers start anew with each checkpoint

    def write(batch: DataFrame, batch_id: int) -> None:
        tx = store.begin()
        last = tx.stream_batch(progress)
        if last >= batch_id:
            return
        write_table = tx.append if last >= 0 else tx.replace
        write_table(MINUTE_TABLE, batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
        tx.set_stream_batch(progress, batch_id)
        tx.commit(f"stream:{stream}", {"batch_id": batch_id})

    writer = (
        minute_sums(logs).writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_minute_traffic(store: LogStore) -> DataFrame:
    """Per minute: requests, mean seconds and error rate as of the last committed batch."""
    if not store.has_table(store.latest(), MINUTE_TABLE):
        return store.spark.createDataFrame(
            [], "minute_bucket string, requests_per_minute bigint, avg_execution_time_sec double, error_rate_pct double"
        )
    updates = store.read_at(store.snapshot(), MINUTE_TABLE)
    latest = updates.groupBy("minute_bucket").agg(
        F.max_by(F.struct("n", "ms", "n_err"), "batch_id").alias("t")
    )
    return latest.select(
        "minute_bucket",
        F.col("t.n").cast("long").alias("requests_per_minute"),
        seconds_from_ms(F.col("t.ms"), F.col("t.n")).alias("avg_execution_time_sec"),
        pct(F.col("t.n_err"), F.col("t.n")).alias("error_rate_pct"),
    ).orderBy("minute_bucket")


def streaming_minute_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream a snapshot's ``system_logs`` through the minute aggregation to completion."""
    store = stage_store(spark)
    logs = file_stream(spark, os.path.join(tables_dir, "system_logs.parquet"), SYSTEM_LOGS)
    start_minute_traffic(store, logs, new_checkpoint(spark, "minutes")).awaitTermination()
    return current_minute_traffic(store)


# Continuous CSV ingestion.

def start_log_ingest(
    store: LogStore, log_lines: DataFrame, checkpoint: str, stream: str = "log_ingest", available_now: bool = True
) -> StreamingQuery:
    """Load landing files as they arrive: each file is one run, as in a batch load.

    Each landing file must arrive whole, in one micro-batch; more lines of a loaded file
    stop the stream with an error. Files that any job has loaded are skipped. ``load_time`` is when its
    micro-batch was processed.
    """

    progress = f"{stream}|{checkpoint}"  # batch numbers start anew with each checkpoint

    def write(batch: DataFrame, batch_id: int) -> None:
        tx = store.begin()
        if tx.stream_batch(progress) >= batch_id:
            return
        now = dt.datetime.now().replace(microsecond=0)
        result = load_files(tx, batch, now)
        tx.set_stream_batch(progress, batch_id)
        tx.commit(f"stream:{stream}", {"batch_id": batch_id, "files_loaded": result.files_loaded})

    writer = log_lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_files(store: LogStore) -> DataFrame:
    return load_result_rows(store).select(
        "file_name", "run_id", "source_type", "total_rows", "inserted_rows", "rejected_rows", "load_time"
    )


def streaming_log_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream a snapshot's ``log_lines`` into a working store seeded from the snapshot."""
    store = stage_store(spark, tables_dir)
    lines = file_stream(spark, os.path.join(tables_dir, "log_lines.parquet"), LOG_LINES)
    start_log_ingest(store, lines, new_checkpoint(spark, "ingest")).awaitTermination()
    return ingested_files(store)
