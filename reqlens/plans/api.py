"""Loading request logs delivered by an ingestion API.

An API delivery is a batch of JSON request bodies (``delivery``, ``seq`` from 1,
``body``), for example one file of JSON lines written by the gateway that receives the
posts. Each delivery becomes one load run with source type ``api``: bodies are validated
by the same rules as CSV records (a body that is not an object of exactly the seven
fields is an ``Invalid payload``), accepted rows go to ``system_logs``, rejects keep the
body as their payload, and one audit row per delivery goes to ``etl_metrics``, all in one
store commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.config import DEFAULT_AS_OF
from reqlens.plans.ingest import load_files, load_result_rows
from reqlens.sources.landing import read_landing_lines
from reqlens.sources.store import LogStore


def read_api_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines delivery files under ``folder`` as (``delivery``, ``seq``, ``body``)."""
    lines = read_landing_lines(spark, folder, pattern="*.jsonl", name_root=folder)
    return lines.select(F.col("file_name").alias("delivery"), F.col("line_no").alias("seq"), F.col("line").alias("body"))


def api_log_ingest(store: LogStore, requests: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load every delivery of ``requests`` as one run and commit; one result row per delivery."""
    lines = requests.select(
        F.col("delivery").alias("file_name"), F.col("seq").cast("long").alias("line_no"), F.col("body").alias("line")
    )
    tx = store.begin()
    result = load_files(tx, lines, as_of, source_type="api", json_bodies=True)
    tx.commit("api_log_ingest", {"as_of": as_of.isoformat(), "files_loaded": result.files_loaded,
                                 "rows_inserted": result.rows_inserted, "rows_rejected": result.rows_rejected})
    return load_result_rows(store, result.runs).withColumnRenamed("file_name", "delivery")
