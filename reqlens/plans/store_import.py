"""Creating a new log store from the exported tables of an older one."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.operators.quality import row_rules
from reqlens.sources.store import LogStore, Transaction, scratch_root, written_once
from reqlens.sources.tables import STORE_SCHEMAS, conform, table_path

# Tables in the order in which they are filled: a reject needs its run.
ORDER = sorted(STORE_SCHEMAS, key=lambda name: name == "rejected_logs")


def broken_rule(table: str) -> Column:
    """The name of the first rule of ``table`` that a row breaks, or null."""
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in row_rules(table).items()])


def _import_table(tx: Transaction, name: str, rows: DataFrame) -> tuple[str, int, int, int, int]:
    """Fill one table; returns its name and how many rows were read, stored, refused and repeated."""
    judged = conform(rows, STORE_SCHEMAS[name]).withColumn("rule", broken_rule(name))
    if name == "rejected_logs":
        runs = tx.table("etl_metrics").select(F.col("run_id").alias("etl_run_id"), F.lit(True).alias("has_run"))
        orphan = F.when(F.col("has_run").isNull(), F.lit("foreign_key_etl_run_id"))
        judged = judged.join(runs, "etl_run_id", "left").withColumn("rule", F.coalesce("rule", orphan)).drop("has_run")
    judged = written_once(judged)
    counts = judged.agg(F.count(F.lit(1)), F.count("rule")).first()
    refused = judged.where("rule is not null").select(
        F.lit(name).alias("table_name"), "rule", F.to_json(F.struct(*STORE_SCHEMAS[name].names)).alias("row"))
    tx.append("refused_rows", refused)
    before = len(tx.entries(name))
    tx.append(name, judged.where("rule is null").dropDuplicates([STORE_SCHEMAS[name].names[0]]))
    written = tx.entries(name)[before:]
    stored = tx.store.read_entries(tx.state, name, written).count()
    return name, counts[0], stored, counts[1], counts[0] - counts[1] - stored


def store_import(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> tuple[LogStore, DataFrame]:
    """Create a store at ``root`` and fill its six tables from ``tables``, unchanged.

    A row that lacks a required value, breaks a length or value rule or, as a reject, has no
    stored run is kept in ``refused_rows`` with the first rule it breaks. Of rows with equal
    first columns one is stored. All tables become visible together; a missing one stays
    empty. Also returns one row of counts for each table.
    """
    store = LogStore.create(spark, root)
    tx = store.begin()
    counts = [_import_table(tx, name, tables.get(name, spark.createDataFrame([], STORE_SCHEMAS[name]))) for name in ORDER]
    tx.commit("store_import", {"stored_rows": sum(c[2] for c in counts)})
    return store, spark.createDataFrame(
        counts, "table_name string, read_rows long, stored_rows long, refused_rows long, repeated_rows long").orderBy("table_name")


def store_import_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import a folder's exports into a new store below the session's checkpoint folder."""
    root = os.path.join(scratch_root(spark), f"reqlens-import-{uuid.uuid4().hex}")
    tables = {name: spark.read.parquet(table_path(tables_dir, name)) for name in STORE_SCHEMAS}
    return store_import(spark, root, tables)[1]
