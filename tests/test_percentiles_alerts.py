"""Percentiles and alert replay against brute-force versions over small built inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from reqlens.operators import alerting as A
from reqlens.operators import percentiles as P
from reqlens.sources.tables import SYSTEM_LOGS

# The rows below are made up for the tests.
BASE = dt.datetime(2024, 1, 1)


def _logs(spark, rows):
    """rows: (endpoint, status, timestamp, execution_time)."""
    full = [(i + 1, "10.0.0.1", e, s, t, ms, None, None, None, BASE) for i, (e, s, t, ms) in enumerate(rows)]
    return spark.createDataFrame(full, SYSTEM_LOGS)


def _brute_quantile(values, num, den):
    vs = sorted(values)
    return vs[math.ceil(len(vs) * num / den) - 1]


def _skewed_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    # one hot endpoint holding most rows, wide value range so several bins are used
    for _ in range(3000):
        rows.append(("/hot", 200, BASE, int(rnd.lognormvariate(6, 1.2))))
    for i in range(40):
        for _ in range(rnd.randint(1, 30)):
            rows.append((f"/e{i}", 200, BASE, rnd.choice([0, 1, 5, 999, 1024, 1025, 5000, 70000])))
    rows.append(("/one", 500, BASE, 2**31 - 1))
    return rows


def test_exact_percentiles_match_sorting(spark):
    rows = _skewed_rows()
    got = {r.endpoint: r for r in P.endpoint_latency_percentiles(_logs(spark, rows)).collect()}
    groups = {}
    for e, _, _, ms in rows:
        groups.setdefault(e, []).append(ms)
    assert set(got) == set(groups)
    for e, vs in groups.items():
        r = got[e]
        assert r.total_requests == len(vs)
        assert (r.p50_ms, r.p95_ms, r.p99_ms) == tuple(_brute_quantile(vs, n, d) for _, n, d in P.QUANTILES)


def test_global_percentiles_and_empty(spark):
    rows = _skewed_rows(3)
    r = P.latency_percentiles(_logs(spark, rows)).collect()[0]
    vs = [ms for *_, ms in rows]
    assert r.total_requests == len(vs)
    assert r.p99_ms == _brute_quantile(vs, 99, 100)
    empty = P.latency_percentiles(_logs(spark, [])).collect()
    assert [tuple(x) for x in empty] == [(0, None, None, None)]


def test_approx_percentiles_within_rank_error(spark):
    rows = _skewed_rows(11)
    got = P.approx_endpoint_latency_percentiles(_logs(spark, rows)).collect()
    groups = {}
    for e, _, _, ms in rows:
        groups.setdefault(e, []).append(ms)
    for r in got:
        vs = groups[r.endpoint]
        n = len(vs)
        for (name, num, den) in P.QUANTILES:
            v = getattr(r, name)
            rank = math.ceil(n * num / den)
            assert sum(x < v for x in vs) <= rank + 0.01 * n
            assert sum(x <= v for x in vs) >= rank - 0.01 * n


def _round_half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _python_replay(rows, start, end):
    """Sequential replay: each step sees what earlier steps emitted."""
    out, last = [], {}
    t = start
    while t <= end:
        window = [r for r in rows if t - dt.timedelta(minutes=60) <= r[2] < t]
        n = len(window)
        fired = []
        if n == 0:
            fired.append(("no_traffic_last_60m", Decimal("0.00"), "INFO"))
        else:
            err = _round_half_up(Decimal(100 * sum(r[1] == 500 for r in window)) / n, 2)
            avg = _round_half_up(Decimal(sum(r[3] for r in window)) / (1000 * n), 3)
            sla = _round_half_up(Decimal(100 * sum(r[3] > 500 for r in window)) / n, 2)
            if err > 5:
                fired.append(("error_rate_pct", err, "HIGH"))
            if avg > 1:
                fired.append(("avg_execution_time_sec", _round_half_up(avg, 2), "HIGH"))
            if sla > 10:
                fired.append(("sla_breach_rate_pct", sla, "MEDIUM"))
        for name, value, sev in fired:
            if name in last and last[name] >= t - dt.timedelta(minutes=10):
                continue
            last[name] = t
            out.append((t, name, value, sev))
        t += dt.timedelta(minutes=10)
    return out


def test_replay_matches_sequential_run(spark):
    rnd = random.Random(5)
    start, end = dt.datetime(2024, 1, 1, 0, 10), dt.datetime(2024, 1, 1, 8, 0)
    rows = []
    for _ in range(400):
        ts = dt.datetime(2023, 12, 31, 23, 0) + dt.timedelta(seconds=rnd.randint(0, 6 * 3600))
        rows.append(("/a", rnd.choice([200, 200, 200, 500]), ts, rnd.choice([20, 400, 800, 2500])))
    # a quiet gap, then a single row exactly on a step boundary and one just before
    rows.append(("/a", 200, dt.datetime(2024, 1, 1, 7, 0), 10))
    rows.append(("/a", 200, dt.datetime(2024, 1, 1, 6, 59, 59, 999000), 10))
    got = [tuple(r) for r in A.alert_history_replay(spark, _logs(spark, rows), start, end).collect()]
    assert got == sorted(_python_replay(rows, start, end), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("ms,expected", [(5004, []), (5005, ["error_rate_pct"])])
def test_health_check_rounding_boundary(spark, ms, expected):
    """An error rate of 5.004 % rounds to 5.00 and does not fire; 5.005 % does."""
    as_of = dt.datetime(2024, 1, 1, 12)
    ts = as_of - dt.timedelta(minutes=5)
    n = 100000
    errors = ms  # errors out of 100000 requests: 5004 → 5.004 %
    rows = [("/a", 500 if i < errors else 200, ts, 1) for i in range(n)]
    df = _logs(spark, rows)
    alerts = spark.createDataFrame([], "alert_id long, endpoint string, metric_name string, "
                                       "metric_value decimal(10,2), severity string, alert_time timestamp_ntz")
    names = [r.metric_name for r in A.alert_candidates(df, alerts, as_of).collect()]
    assert names == expected


def test_cooldown_boundary(spark):
    as_of = dt.datetime(2024, 1, 1, 12)
    df = _logs(spark, [("/a", 500, as_of - dt.timedelta(minutes=1), 900)])
    alerts = spark.createDataFrame(
        [(1, None, "error_rate_pct", Decimal("9.00"), "HIGH", as_of - dt.timedelta(minutes=10)),
         (2, None, "sla_breach_rate_pct", Decimal("9.00"), "MEDIUM", as_of - dt.timedelta(minutes=10, seconds=1)),
         (3, None, "avg_execution_time_sec", Decimal("9.00"), "HIGH", None)],
        "alert_id long, endpoint string, metric_name string, metric_value decimal(10,2), severity string, "
        "alert_time timestamp_ntz",
    )
    names = sorted(r.metric_name for r in A.alert_candidates(df, alerts, as_of).collect())
    assert names == ["sla_breach_rate_pct"]
    empty = _logs(spark, [])
    assert [r.metric_name for r in A.alert_candidates(empty, alerts, as_of).collect()] == ["no_traffic_last_60m"]
