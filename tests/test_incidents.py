"""Incident windows on built traffic: buckets, thresholds and gap merging."""

from __future__ import annotations

import datetime as dt

from reqlens.operators.incidents import incident_windows
from reqlens.sources.tables import SYSTEM_LOGS

# The traffic below is made up for the test.
T0 = dt.datetime(2025, 12, 31, 22, 0)


def _bucket(start_min, n, errors, ms=10):
    ts = T0 + dt.timedelta(minutes=start_min, seconds=30)
    return [(ts, 500 if i < errors else 200, ms) for i in range(n)]


def test_windows(spark):
    rows = _bucket(0, 20, 2) + _bucket(10, 20, 1)        # degraded, then 5 %: not degraded
    rows += _bucket(20, 20, 4)                            # degraded, 20 min after the first: merged
    rows += _bucket(60, 19, 19)                           # too few requests
    rows += _bucket(90, 25, 0, ms=900)                    # SLA breaches only: degraded, a new window
    data = [(i, "10.0.0.1", "/a", s, t, ms, None, None, None, T0) for i, (t, s, ms) in enumerate(rows)]
    got = [tuple(r) for r in incident_windows(spark.createDataFrame(data, SYSTEM_LOGS)).collect()]
    assert got == [
        ("2025-12-31 22:00:00", "2025-12-31 22:30:00", 2, 40, 6, 15.0, 0.0, "2025-12-31 22:20:00"),
        ("2025-12-31 23:30:00", "2025-12-31 23:40:00", 1, 25, 0, 0.0, 100.0, "2025-12-31 23:30:00"),
    ]
