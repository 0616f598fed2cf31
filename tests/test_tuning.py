"""Tuning advice: the least-squares fit against numpy, and planted patterns found."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from reqlens.operators.tuning import performance_tuning_engine
from reqlens.sources.tables import SYSTEM_LOGS

# The traffic below is made up for the test.
BASE = dt.datetime(2025, 12, 1)


def test_fit_and_planted_actions(spark):
    rnd = random.Random(1)
    rows, i = [], 0
    # /scan: latency driven by rows scanned; /join: by joins; /flat: neither
    for ep, n in (("/scan", 400), ("/join", 300), ("/flat", 300)):
        for _ in range(n):
            i += 1
            r, j = rnd.randint(0, 5000), rnd.randint(0, 6)
            if ep == "/scan":
                ms = 10 + 2 * r / 10 + rnd.randint(0, 5)
            elif ep == "/join":
                ms = 20 + 80 * j + rnd.randint(0, 5)
            else:
                ms = 50 + rnd.randint(0, 5)
            ts = BASE + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 7))
            rows.append((i, "10.0.0.1", ep, 200, ts, int(ms), r, j, None, BASE))
    out = performance_tuning_engine(spark.createDataFrame(rows, SYSTEM_LOGS)).collect()
    by = {}
    for r in out:
        by.setdefault(r.endpoint, {})[r.action] = r
    assert "reduce_rows_scanned" in by["/scan"]
    assert "reduce_joins" in by["/join"]
    assert set(by["/flat"]) == {"no_action"}

    scan = [r for r in rows if r[2] == "/scan"]
    x = np.array([[1.0, r[6], r[7]] for r in scan])
    y = np.array([float(r[5]) for r in scan])
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    got = by["/scan"]["reduce_rows_scanned"]
    assert abs(got.ms_per_1k_rows - coef[1] * 1000) < 0.01
    assert abs(got.ms_per_join - coef[2]) < 0.01
    assert got.fit_r2 > 0.99
