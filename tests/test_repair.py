"""Repairs of the store: recovered rejects, undone double loads, and the import of old tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reqlens.operators.quality import check_constraints
from reqlens.plans.store_import import store_import
from reqlens.sources.tables import  STORE_SCHEMAS, SYSTEM_LOGS
from tests.conftest import data_dir
from tests.helpers import as_multiset, spark_rows

TIME = dt.datetime(2026, 1, 1)
FIELDS = '"ip": "1.1.1.1", "endpoint": "/a", "status": "200", "timestamp": "2025-12-31 10:00:00.000"'

# made-up payloads, each with the rule that still fails
PAYLOADS = [
    (f'{{{FIELDS}, "execution_time": "-5", "rows_scanned": "", "joins_count": ""}}', None),
    (f'{{{FIELDS}, "execution_time": 7, "other": [1]}}', None),
    (f'{{{FIELDS}, "execution_time": 7, "rows_scanned": null}}', None),
    (f'{{{FIELDS}}}', "Data type parsing error"),
    (f'{{{FIELDS}, "execution_time": "-5", "joins_count": "-1"}}', "Negative joins_count"),
    (f'{{{FIELDS}, "execution_time": "-99999999999"}}', "Data type parsing error"),
    ("{}", "Missing endpoint"),
    ('["1.1.1.1", "/a"]', "Invalid column count"),
    ('{"ip": ', "Invalid column count"),
    ("", "Invalid column count"),
    ("null", "Invalid column count"),
    ('"text"', "Invalid column count"),
]


def plain_repair(logs, archive, loads):
    """Deleted rows of each run, by the definition."""
    requests = {r[0]: r for r in [*archive, *logs]}  # the log's values win
    runs = defaultdict(Counter)
    for r in requests.values():
        if r[8]:
            runs[r[8]][r[1:8]] += 1
    copy_of = {}
    for run in runs:
        alike = [other for other in runs if runs[other] == runs[run]]
        first = min(alike, key=lambda x: (x not in loads, loads.get(x, TIME), x))
        if first != run:
            copy_of[run] = first
    doomed = {i for i, r in requests.items() if r[8] in copy_of}
    deleted = defaultdict(lambda: [0, 0])
    seen = set()
    for r in logs:
        if r[0] in doomed or r[0] in seen:
            deleted[r[8]][0] += 1
        seen.add(r[0])
    for r in archive:
        deleted[r[8]][1] += r[0] in doomed
    return {(run, copy_of.get(run), *n) for run, n in deleted.items() if any(n)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_imported_store_keeps_all_rules(spark, scratch_dir, folder):
    tables = {name: spark.read.parquet(os.path.join(data_dir(folder), f"{name}.parquet")) for name in STORE_SCHEMAS}
    store, counts = store_import(spark, os.path.join(scratch_dir, "new"), tables)
    for row in counts.collect():
        assert row.read_rows == tables[row.table_name].count()
        assert row.read_rows == row.stored_rows + row.refused_rows + row.repeated_rows
        assert store.table(row.table_name).count() == row.stored_rows
        assert store.table("refused_rows").where(F.col("table_name") == row.table_name).count() == row.refused_rows
    assert check_constraints({name: store.table(name) for name in STORE_SCHEMAS}).where("violations > 0").collect() == []
    kept = store.table("system_logs").exceptAll(tables["system_logs"].select(SYSTEM_LOGS.names))
    assert as_multiset(spark_rows(kept)) == []
    top = store.table("system_logs").select("id").union(store.table("system_logs_archive").select("id")).agg(F.max("id")).first()[0]
    assert store.begin().next_id("system_logs") == top + 1


def test_import_without_tables(spark, scratch_dir):
    store, counts = store_import(spark, os.path.join(scratch_dir, "new"), {})
    assert [tuple(r)[1:] for r in counts.collect()] == [(0, 0, 0, 0)] * 6
    assert all(store.table(name).count() == 0 for name in STORE_SCHEMAS)
