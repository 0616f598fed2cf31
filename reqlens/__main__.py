"""Command line: run a report over a snapshot folder, or a store operation.

    python -m reqlens report endpoint_risk_score --tables /data/snapshot [--out /data/out] [--show 20]
    python -m reqlens load --store /warehouse/reqlens --lines /data/log_lines.parquet [--as-of 2026-01-01T00:00:00]
    python -m reqlens load --store /warehouse/reqlens --folder /data/landing
    python -m reqlens daily --store /warehouse/reqlens --lines /data/log_lines.parquet [--as-of ...]
    python -m reqlens attach --store /warehouse/reqlens --tables /data/snapshot
    python -m reqlens import --store /warehouse/reqlens --tables /data/old-store
    python -m reqlens reload --store /warehouse/reqlens --folder /data/cleaned
    python -m reqlens retention --store /warehouse/reqlens [--as-of 2026-01-01T00:00:00]

``health``, ``feeds``, ``diagnostics``, ``notifications``, ``reprocess`` (quarantined records)
and ``undo-copies`` (double loads) take the same options as ``retention``.

Runs under ``spark-submit`` as well; the session comes from ``SparkSession.builder``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from reqlens.config import as_timestamp
from reqlens.plans import ingest, operations, repair
from reqlens.plans import reports as report_jobs
from reqlens.plans.store_import import store_import
from reqlens.sources.landing import landing_file_names, read_landing_files
from reqlens.sources.store import LogStore, attach
from reqlens.sources.tables import STORE_SCHEMAS, table_path


def _reports() -> dict[str, object]:
    return {name[: -len("_job")]: fn for name, fn in inspect.getmembers(report_jobs, inspect.isfunction)
            if name.endswith("_job")}


# Commands that work on a store alone; each takes the store and the moment it counts as now.
STORE_COMMANDS = {
    "retention": operations.archive_and_purge_logs,
    "health": operations.system_health_check,
    "feeds": lambda store, as_of: operations.dashboard_feed_refresh(store),
    "diagnostics": operations.diagnostics_report_refresh,
    "notifications": operations.alert_notifications,
    "reprocess": repair.quarantine_reprocess,
    "undo-copies": lambda store, as_of: repair.duplicate_load_repair(store),
}


def _emit(df: DataFrame, out: str | None, show: int) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reqlens", description="Request-log analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run a report over a snapshot folder")
    rep.add_argument("name", choices=sorted(_reports()))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--as-of")
    rep.add_argument("--out")
    rep.add_argument("--show", type=int, default=20)
    for cmd in ("load", "daily", "reload"):
        p = sub.add_parser(cmd, help=f"{cmd} into a log store")
        p.add_argument("--store", required=True)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--lines", help="log_lines dataset (Parquet)")
        src.add_argument("--folder", help="landing folder of raw CSV files")
        p.add_argument("--as-of")
    for cmd, text in (("attach", "create a log store over a snapshot folder"),
                      ("import", "create a log store and fill it from exported tables")):
        p = sub.add_parser(cmd, help=text)
        p.add_argument("--store", required=True)
        p.add_argument("--tables", required=True)
    for cmd in STORE_COMMANDS:
        p = sub.add_parser(cmd, help=f"{cmd} of a log store")
        p.add_argument("--store", required=True)
        p.add_argument("--as-of")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reqlens-{args.command}").getOrCreate()
    if args.command == "report":
        job = _reports()[args.name]
        kwargs = {"as_of": as_timestamp(args.as_of)} if args.as_of and "as_of" in inspect.signature(job).parameters else {}
        _emit(job(spark, args.tables, **kwargs), args.out, args.show)
    elif args.command == "attach":
        store = attach(spark, args.store, args.tables)
        print(f"log store at {store.root}, version {store.version()}")
    elif args.command == "import":
        tables = {name: spark.read.parquet(table_path(args.tables, name)) for name in STORE_SCHEMAS}
        store_import(spark, args.store, tables)[1].show(truncate=False)
    elif args.command in STORE_COMMANDS:
        STORE_COMMANDS[args.command](LogStore(spark, args.store), as_timestamp(args.as_of)).show(truncate=False)
    else:
        store = LogStore(spark, args.store)
        if args.lines:
            lines, names = spark.read.parquet(args.lines), None
        else:
            lines, names = read_landing_files(spark, args.folder), landing_file_names(spark, args.folder)
        as_of = as_timestamp(args.as_of)
        if args.command == "reload":
            done = ingest.bulk_log_reload(store, lines, as_of)
            print(f"{done.loaded_rows} rows loaded, {done.dropped_rows} dropped")
        else:
            run = ingest.csv_log_load if args.command == "load" else operations.daily_operations_run
            run(store, lines, as_of, names).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
