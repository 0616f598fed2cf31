"""Thresholds and ladder branches, each at its boundary, on small built logs."""

from __future__ import annotations

import datetime as dt

from reqlens.operators import diagnostics as D
from reqlens.operators import feeds as FD
from reqlens.operators import reports as R
from reqlens.sources.tables import ETL_METRICS, REJECTED_LOGS, SYSTEM_LOGS

# All request rows below are made up for the tests.
BASE = dt.datetime(2025, 12, 31, 12, 0)


def logs(spark, rows):
    """rows: (endpoint, status, execution_time[, rows_scanned, joins_count[, timestamp]])."""
    out = []
    for i, r in enumerate(rows):
        ep, status, ms = r[:3]
        scanned, joins = (r[3], r[4]) if len(r) > 3 else (None, None)
        ts = r[5] if len(r) > 5 else BASE
        out.append((i + 1, "10.0.0.1", ep, status, ts, ms, scanned, joins, None, BASE))
    return spark.createDataFrame(out, SYSTEM_LOGS)


def by(df, key):
    return {getattr(r, key): r for r in df.collect()}


def test_latency_buckets_and_severity(spark):
    df = logs(spark, [("/a", 200, ms) for ms in (100, 101, 300, 301, 700, 701, 2999, 3000, 5000, 5001)])
    buckets = {r.latency_bucket: r.request_count for r in R.latency_buckets(df).collect()}
    assert buckets == {"Excellent": 1, "Good": 2, "Moderate": 2, "Slow": 5}
    sev = by(D.alert_severity_classes(df), "alert_severity")
    assert {k: v.request_count for k, v in sev.items()} == {"NORMAL": 7, "MEDIUM": 2, "HIGH": 1}
    assert sev["HIGH"].max_execution_time_sec == 5.001


def test_minimum_requests_and_half_up_rounding(spark):
    rows = [("/nine", 200, 10)] * 9 + [("/ten", 200, 10)] * 10
    rows += [("/e", 500, 10)] * 23 + [("/e", 200, 10)] * 137
    df = logs(spark, rows)
    summary = by(R.endpoint_summary(df), "endpoint")
    assert set(summary) == {"/ten", "/e"}
    assert summary["/e"].error_rate_pct == 14.38
    assert by(R.endpoint_risk_score(df), "endpoint")["/nine"].total_requests == 9


def test_system_problem_summary_ladder(spark):
    def verdict(n_sla, n):
        rows = [("/a", 200, 501)] * n_sla + [("/a", 200, 500)] * (n - n_sla)
        return D.system_problem_summary(logs(spark, rows)).first()

    assert verdict(40, 100).impact_level == "HIGH"
    assert verdict(39, 100).impact_level == "MEDIUM"
    assert verdict(20, 100).problem_statement == "Moderate SLA breach rate"
    assert verdict(19, 100).impact_level == "LOW"
    empty = D.system_problem_summary(logs(spark, [])).first()
    assert (empty.impact_level, empty.avg_execution_time_sec, empty.sla_breach_rate_pct) == ("LOW", None, None)


def test_endpoint_action_matrix_ladders(spark):
    rows = [("/slow", 200, 100)] * 9 + [("/slow", 200, 6000)]          # mean 0.69 s, sla 10 %
    rows += [("/err", 500, 10)] * 8 + [("/err", 200, 10)] * 92           # err exactly 8 %
    rows += [("/sla", 200, 501)] * 35 + [("/sla", 200, 10)] * 65         # sla exactly 35 %
    rows += [("/mid", 200, 450)] * 10                                    # mean exactly 0.45 s
    rows += [("/ok", 200, 449)] * 10
    m = by(D.endpoint_action_matrix(logs(spark, rows)), "endpoint")
    assert (m["/slow"].problem_statement, m["/slow"].impact_level) == ("Slow endpoint", "MEDIUM")
    assert (m["/err"].problem_statement, m["/err"].impact_level) == ("High error endpoint", "HIGH")
    assert (m["/sla"].problem_statement, m["/sla"].impact_level) == ("High SLA breach endpoint", "HIGH")
    assert (m["/mid"].problem_statement, m["/mid"].impact_level) == ("Endpoint stable", "MEDIUM")
    assert m["/ok"].impact_level == "LOW"


def test_high_error_endpoints_ladder(spark):
    rows = [("/e10", 500, 10)] * 10 + [("/e10", 200, 10)] * 90
    rows += [("/e5", 500, 10)] * 5 + [("/e5", 200, 10)] * 95
    rows += [("/e4", 500, 10)] * 4 + [("/e4", 200, 10)] * 96
    rows += [("/lat", 200, 600)] * 10
    got = by(D.high_error_endpoints(logs(spark, rows)), "endpoint")
    assert set(got) == {"/e10", "/e5", "/lat"}
    assert got["/e10"].root_cause == "Error handling issue"
    assert got["/e5"].root_cause == "Stable error profile"
    assert got["/lat"].root_cause == "Latency + reliability issue"


def test_hour_and_minute_verdicts(spark):
    peak = [("/a", 200, 500, None, None, BASE.replace(hour=3))] * 1000
    spike = [("/a", 500, 10, None, None, BASE.replace(hour=4))] * 8 + [("/a", 200, 10, None, None, BASE.replace(hour=4))] * 92
    hours = by(D.hourly_bottlenecks(logs(spark, peak + spike)), "hour_of_day")
    assert hours[3].problem_statement == "Peak-hour overload" and hours[4].impact_level == "MEDIUM"

    m1, m2, m3 = BASE.replace(hour=5), BASE.replace(hour=6), BASE.replace(hour=7)
    burst = [("/a", 200, 600, None, None, m1)] * 50
    errs = [("/a", 500, 10, None, None, m2)] * 2 + [("/a", 200, 10, None, None, m2)] * 18
    few = [("/a", 200, 10, None, None, m3)] * 19
    minutes = by(D.heavy_minute_buckets(logs(spark, burst + errs + few)), "minute_bucket")
    assert set(minutes) == {"2025-12-31 05:00:00", "2025-12-31 06:00:00"}
    assert minutes["2025-12-31 05:00:00"].root_cause == "Traffic burst causing latency"
    assert minutes["2025-12-31 06:00:00"].root_cause == "Error spike in minute bucket"


def test_query_complexity_and_root_cause(spark):
    rows = [("/scan", 200, 10, 5000, 0)] * 10
    rows += [("/join", 200, 10, 0, 5)] * 10
    rows += [("/mid", 200, 10, 2000, 0)] * 10
    rows += [("/slowscan", 200, 6000, 6000, 0)] * 10
    rows += [("/nulls", 200, 10, None, None)] * 10
    qc = by(D.query_complexity(logs(spark, rows)), "endpoint")
    assert (qc["/scan"].problem_statement, qc["/scan"].impact_level) == ("High table scan pressure", "HIGH")
    assert qc["/join"].problem_statement == "Join-heavy query pattern"
    assert (qc["/mid"].problem_statement, qc["/mid"].impact_level) == ("Query complexity acceptable", "MEDIUM")
    assert qc["/nulls"].avg_rows_scanned == 0.0
    rc = by(D.endpoint_root_cause(logs(spark, rows)), "endpoint")
    assert set(rc) == {"/scan", "/join", "/mid", "/slowscan"}
    assert (rc["/slowscan"].problem, rc["/slowscan"].recommended_solution) == (
        "Slow query", "Create selective indexes on endpoint/timestamp/status filters")
    assert rc["/join"].cause == "joins_count > 2"


def test_risk_score_caps_and_empty_inputs(spark):
    df = logs(spark, [("/worst", 500, 5000)] * 3 + [("/best", 200, 0)])
    scores = by(R.endpoint_risk_score(df), "endpoint")
    assert scores["/worst"].endpoint_risk_score == 115.0 and scores["/best"].endpoint_risk_score == 0.0
    empty = logs(spark, [])
    kpi = FD.feed_kpi_summary(empty).first()
    assert kpi.total_requests == 0 and kpi.error_count is None and kpi.health_score_pct is None
    assert R.total_requests(empty).first().total_requests == 0
    assert R.error_requests(empty).first().error_requests == 0
    assert R.endpoint_summary(empty).count() == 0 and R.status_distribution(empty).count() == 0


def test_rejection_actions_ladder(spark):
    reasons = ["Invalid status code: 999"] * 30 + ["Negative execution_time"] * 15 + ["Missing endpoint"] * 14
    reasons += ["Data type parsing error"] * 41
    rows = [(i, "run", "csv", i, r, "{}", BASE) for i, r in enumerate(reasons)]
    got = by(D.rejection_actions(spark.createDataFrame(rows, REJECTED_LOGS)), "reason")
    assert got["Invalid status code: 999"].impact_level == "HIGH"
    assert got["Negative execution_time"].impact_level == "MEDIUM"
    assert got["Missing endpoint"].impact_level == "LOW"
    assert got["Negative execution_time"].recommended_solution.startswith("Clamp invalid latency")
    assert got["Missing endpoint"].recommended_solution.startswith("Validate endpoint format")
    assert got["Data type parsing error"].recommended_solution.startswith("Review rejection sample")


def test_etl_freshness_and_delay(spark):
    as_of = dt.datetime(2026, 1, 1)

    def runs(*times):
        return spark.createDataFrame([(f"r{i}", "csv", 0, 0, 0, t, None) for i, t in enumerate(times)], ETL_METRICS)

    def status(delta):
        return D.etl_delay_status(runs(as_of - delta), as_of).first()

    assert (status(dt.timedelta(minutes=15, seconds=59)).etl_delay_minutes, status(dt.timedelta(minutes=15, seconds=59)).pipeline_status) == (15, "HEALTHY")
    assert status(dt.timedelta(minutes=16)).pipeline_status == "DELAYED"
    assert status(dt.timedelta(minutes=60, seconds=59)).pipeline_status == "DELAYED"
    assert status(dt.timedelta(minutes=61)).pipeline_status == "CRITICAL_DELAY"
    none = D.etl_delay_status(runs(), as_of).first()
    assert (none.pipeline_status, none.last_etl_run_time, none.etl_delay_minutes) == ("NO_RUN_HISTORY", None, None)
    assert D.etl_freshness(runs(as_of - dt.timedelta(seconds=100, milliseconds=900)), as_of).first()[0] == 1.67
    assert D.etl_freshness(runs(as_of + dt.timedelta(seconds=90)), as_of).first()[0] == -1.5
    assert D.etl_freshness(runs(), as_of).first()[0] is None
    zero = D.etl_run_quality(spark.createDataFrame([("r", "csv", 0, 0, 0, as_of, None)], ETL_METRICS)).first()
    assert zero.inserted_pct is None and zero.rejected_pct is None
