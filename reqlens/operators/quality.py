"""Data-quality checks over the log store.

``check_constraints`` counts rows breaking each table rule (not-null, length, value
checks, primary and foreign keys) as a gate before writes are published; all row rules of
a table are counted in one pass over it. ``etl_run_reconciliation`` compares each load
run's audit counts with the rows it left behind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.config import VALID_STATUSES
from reqlens.sources.tables import STORE_SCHEMAS

# Longest text each column may hold, in characters.
MAX_LENGTH = {
    "ip": 45, "endpoint": 255, "etl_run_id": 36, "run_id": 36, "source_type": 20, "reason": 100,
    "notes": 500, "metric_name": 100, "severity": 20, "comparison_operator": 10,
}

SOURCE_TYPES = ("csv", "api", "batch", "manual")


def _value_checks(table: str) -> dict[str, Column]:
    """Rules on values, as conditions that mark a violating row (nulls never violate)."""
    c = F.col
    if table == "system_logs":
        return {
            "check_status": ~c("status").isin(*VALID_STATUSES),
            "check_execution_time": c("execution_time") < 0,
            "check_rows_scanned": c("rows_scanned") < 0,
            "check_joins_count": c("joins_count") < 0,
        }
    if table == "etl_metrics":
        return {
            "check_total_rows": c("total_rows") < 0,
            "check_inserted_rows": c("inserted_rows") < 0,
            "check_rejected_rows": c("rejected_rows") < 0,
            "check_source_type": ~c("source_type").isin(*SOURCE_TYPES),
        }
    return {}


def row_rules(table: str) -> dict[str, Column]:
    """Every per-row rule of ``table``, by constraint name."""
    schema = STORE_SCHEMAS[table]
    rules: dict[str, Column] = {}
    for f in schema.fields:
        if not f.nullable:
            rules[f"not_null_{f.name}"] = F.col(f.name).isNull()
    for f in schema.fields:
        if f.name in MAX_LENGTH:
            rules[f"length_{f.name}"] = F.length(F.col(f.name)) > MAX_LENGTH[f.name]
    rules.update(_value_checks(table))
    return rules


def _counts(table: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()]
    wide = df.agg(*aggs)
    return wide.unpivot([], list(rules), "constraint_name", "violations").select(
        F.lit(table).alias("table_name"), "constraint_name", F.col("violations").cast("long")
    )


def _primary_key(table: str, df: DataFrame) -> DataFrame:
    key = STORE_SCHEMAS[table].fields[0].name
    # rows minus distinct values, over non-null keys: a per-key count, then a sum
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"), "violations"
    )


def _foreign_key(rejected: DataFrame, runs: DataFrame) -> DataFrame:
    # rejects are counted per run first, so that one run's many rejects are a single row of the join
    per_run = rejected.where(F.col("etl_run_id").isNotNull()).groupBy("etl_run_id").agg(F.count(F.lit(1)).alias("c"))
    orphans = per_run.join(runs.select(F.col("run_id").alias("etl_run_id")), "etl_run_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit("rejected_logs").alias("table_name"), F.lit("foreign_key_etl_run_id").alias("constraint_name"), "violations"
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, constraint_name), zero counts included."""
    parts = []
    for name in STORE_SCHEMAS:
        df = tables[name]
        parts.append(_counts(name, df, row_rules(name)))
        parts.append(_primary_key(name, df))
    parts.append(_foreign_key(tables["rejected_logs"], tables["etl_metrics"]))
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "constraint_name")


def etl_run_reconciliation(runs: DataFrame, logs: DataFrame, archive: DataFrame, rejected: DataFrame) -> DataFrame:
    """Audit counts of each run against its live, archived and quarantined rows.

    Every side is first reduced to one row per run; the distinct ids of a run are found by
    grouping on (run, id), which spreads even a run holding most of the rows over all tasks.
    """
    audit = runs.select("run_id", F.lit(True).alias("in_audit"), "total_rows", "inserted_rows", "rejected_rows")
    ids = (
        logs.select("etl_run_id", "id").unionByName(archive.select("etl_run_id", "id"))
        .where(F.col("etl_run_id").isNotNull())
        .dropDuplicates(["etl_run_id", "id"])
        .groupBy(F.col("etl_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("loaded_ids"))
    )
    live = (
        logs.where(F.col("etl_run_id").isNotNull())
        .groupBy(F.col("etl_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("live_rows"))
    )
    quarantined = (
        rejected.where(F.col("etl_run_id").isNotNull())
        .groupBy(F.col("etl_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("quarantined"))
    )
    joined = audit.join(ids, "run_id", "full").join(live, "run_id", "full").join(quarantined, "run_id", "full")
    loaded = F.coalesce(F.col("loaded_ids"), F.lit(0)).cast("long")
    q = F.coalesce(F.col("quarantined"), F.lit(0)).cast("long")
    has_audit = F.col("in_audit").isNotNull()
    return joined.select(
        "run_id",
        has_audit.alias("in_audit"),
        "total_rows", "inserted_rows", "rejected_rows",
        loaded.alias("loaded_ids"),
        F.coalesce(F.col("live_rows"), F.lit(0)).cast("long").alias("live_rows"),
        q.alias("quarantined"),
        F.when(has_audit, F.col("total_rows") == F.col("inserted_rows") + F.col("rejected_rows")).alias("audit_balanced"),
        F.when(has_audit, F.col("inserted_rows") == loaded).alias("inserted_matches"),
        F.when(has_audit, F.col("rejected_rows") == q).alias("rejected_matches"),
    ).orderBy("run_id")
