"""Duplicate-load detection and lateness on small built logs."""

from __future__ import annotations

import datetime as dt

from reqlens.operators.ingestion import duplicate_load_runs, ingestion_lateness
from reqlens.sources.tables import SYSTEM_LOGS

# The rows below are made up for the tests.
T0 = dt.datetime(2025, 12, 1, 10)


def _rows(run, items, start_id, ingested=T0):
    return [(start_id + i, "10.0.0.1", ep, 200, T0 + dt.timedelta(seconds=s), 10, None, 1, run, ingested)
            for i, (ep, s) in enumerate(items)]


def test_duplicates_ignore_order_and_ids(spark):
    base = [("/a", 1), ("/b", 2), ("/a", 1)]
    rows = _rows("r1", base, 1) + _rows("r2", list(reversed(base)), 100)
    rows += _rows("r3", base[:2], 200)                 # a subset is not a copy
    rows += _rows("r4", base + [("/a", 1)], 300)       # one more repeat is not a copy
    rows += _rows(None, base, 400)                     # rows outside any run are ignored
    got = [tuple(r) for r in duplicate_load_runs(spark.createDataFrame(rows, SYSTEM_LOGS)).collect()]
    assert got == [("r1", "r1", 3, 2), ("r2", "r1", 3, 2)]


def test_lateness_counts(spark):
    ingested = T0 + dt.timedelta(days=2)
    rows = _rows("late", [("/a", 0), ("/a", 86400 + 1)], 1, ingested)
    rows += _rows("future", [("/a", 3 * 86400)], 10, ingested)
    got = {r.run_id: r for r in ingestion_lateness(spark.createDataFrame(rows, SYSTEM_LOGS)).collect()}
    assert (got["late"].late_rows, got["late"].future_rows, got["late"].max_lag_hours) == (1, 0, 48.0)
    assert (got["future"].late_rows, got["future"].future_rows, got["future"].max_lag_hours) == (0, 1, -24.0)
