"""Results that depend on times must not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from reqlens.functions.times import elapsed_micros, minute_text, ntz
from reqlens.operators.clean import clean_logs
from reqlens.operators.diagnostics import etl_delay_status, etl_freshness
from reqlens.operators.incidents import time_bucket
from reqlens.operators.ingestion import duplicate_load_runs, ingestion_lateness


@pytest.fixture(params=["UTC", "Australia/Sydney"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


# Sydney skips the hour from 02:00 to 03:00 on this day; the rows are made up
SKIPPED = "2025-10-05 02:34:56.789"
LOGS = "id long, ip string, endpoint string, status short, timestamp timestamp_ntz, execution_time int, rows_scanned int, joins_count int, etl_run_id string, ingested_at timestamp_ntz"


def _logs(spark, rows):
    text = LOGS.replace("timestamp_ntz", "string")
    return spark.createDataFrame(rows, text).selectExpr(*[f"cast({c.split()[0]} as {c.split()[1]})" for c in LOGS.split(", ")])


def test_times_in_a_skipped_hour(spark, zone):
    end = dt.datetime(2025, 10, 5, 4, 4, 56)
    runs = spark.sql(f"select timestamp_ntz '{SKIPPED}' as load_time")
    row = runs.select(minute_text(runs.load_time), time_bucket(10, "load_time"), elapsed_micros(runs.load_time, ntz(end)), elapsed_micros(ntz(end), runs.load_time)).first()
    assert tuple(row) == ("2025-10-05 02:34:00", "2025-10-05 02:30:00", 5_399_211_000, -5_399_211_000)
    assert etl_delay_status(runs, end).first().etl_delay_minutes == 89
    assert float(etl_freshness(runs, end).first()[0]) == 89.98


def test_reports_in_a_skipped_hour(spark, zone):
    logs = _logs(spark, [(1, "a", "/a", 200, SKIPPED, 1, None, 3, "r1", "2025-10-06 02:34:57"), (2, "a", "/a", 200, SKIPPED, 1, 3, None, "r2", "2025-10-06 02:34:56.789")])
    assert {r.minute_bucket for r in clean_logs(logs).collect()} == {"2025-10-05 02:34:00"}
    assert {r.run_id: r.late_rows for r in ingestion_lateness(logs).collect()} == {"r1": 1, "r2": 0}
    assert duplicate_load_runs(logs).count() == 0  # they differ in which count is null
