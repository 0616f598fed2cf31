"""Streaming jobs: results equal the batch computation, and restarts neither lose nor repeat."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from reqlens.config import CSV_HEADER
from reqlens.operators.clean import minute_bucket
from reqlens.functions import measures as M
from reqlens.sources.store import LogStore
from reqlens.sources.tables import LOG_LINES, SYSTEM_LOGS
from reqlens.streaming import jobs
from tests.helpers import as_multiset, spark_rows

# The rows below are made up for the tests.
BASE = dt.datetime(2025, 12, 31, 22, 0)


def _log_rows(rnd, n, start_id):
    rows = []
    for i in range(n):
        ts = BASE + dt.timedelta(seconds=rnd.randint(0, 3 * 3600), milliseconds=rnd.randint(0, 999))
        rows.append({"id": start_id + i, "ip": "10.0.0.1", "endpoint": "/a", "status": rnd.choice([200, 200, 404, 500]),
                     "timestamp": ts, "execution_time": rnd.randint(0, 3000), "rows_scanned": None,
                     "joins_count": None, "etl_run_id": None, "ingested_at": BASE})
    return rows


def _write_logs(folder, name, rows):
    schema = pa.schema([("id", pa.int64()), ("ip", pa.string()), ("endpoint", pa.string()), ("status", pa.int16()),
                        ("timestamp", pa.timestamp("us")), ("execution_time", pa.int32()),
                        ("rows_scanned", pa.int32()), ("joins_count", pa.int32()), ("etl_run_id", pa.string()),
                        ("ingested_at", pa.timestamp("us"))])
    pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, name))


def _batch_minutes(spark, rows):
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SYSTEM_LOGS)
    return M.aggregate_requests(df, minute_bucket().alias("minute_bucket"), sums=("n", "ms", "n_err")).select(
        "minute_bucket", M.total_requests().alias("requests_per_minute"), M.avg_sec(), M.error_pct()
    )


def test_minute_traffic_survives_restart_with_late_rows(spark, scratch_dir):
    rnd = random.Random(3)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    first = _log_rows(rnd, 300, 1)
    second = _log_rows(rnd, 200, 1000)
    second += first[:20]  # appended again later: repeats count too
    _write_logs(landing, "a.parquet", first[:150])
    _write_logs(landing, "b.parquet", first[150:])
    store = LogStore.create(spark, os.path.join(scratch_dir, "store"))
    checkpoint = os.path.join(scratch_dir, "ck")
    stream = jobs.file_stream(spark, landing, SYSTEM_LOGS, max_files_per_trigger=1)
    jobs.start_minute_traffic(store, stream, checkpoint).awaitTermination()
    assert as_multiset(spark_rows(jobs.current_minute_traffic(store))) == as_multiset(spark_rows(_batch_minutes(spark, first)))
    # more files arrive, holding rows for minutes already reported; the job restarts
    _write_logs(landing, "c.parquet", second)
    stream = jobs.file_stream(spark, landing, SYSTEM_LOGS, max_files_per_trigger=1)
    jobs.start_minute_traffic(store, stream, checkpoint).awaitTermination()
    got = spark_rows(jobs.current_minute_traffic(store))
    assert as_multiset(got) == as_multiset(spark_rows(_batch_minutes(spark, first + second)))


def _write_lines(folder, name, file_name, lines):
    rows = [{"file_name": file_name, "line_no": 1, "line": ",".join(CSV_HEADER)}]
    rows += [{"file_name": file_name, "line_no": i + 2, "line": s} for i, s in enumerate(lines)]
    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, name))


# Made-up request lines for the test.
LINES = [
    "10.0.0.1,/a,200,2025-12-31 23:30:00.000,120,5,1",
    "10.0.0.2,/b,500,2025-12-31 23:40:00.250,2500,,",
    "10.0.0.3,,200,2025-12-31 23:41:00.000,5,1,1",
    "10.0.0.4,/c,999,2025-12-31 23:42:00.000,5,1,1",
]


def test_a_new_checkpoint_loses_and_repeats_nothing(spark, scratch_dir):
    landing, logs = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "logs")
    os.makedirs(landing)
    os.makedirs(logs)
    store = LogStore.create(spark, os.path.join(scratch_dir, "store"))
    rows = _log_rows(random.Random(4), 60, 1)
    for number in (1, 2):
        checkpoint = os.path.join(scratch_dir, f"ck{number}")
        _write_lines(landing, f"f{number}.parquet", f"in/f{number}.csv", LINES[:number])
        jobs.start_log_ingest(store, jobs.file_stream(spark, landing, LOG_LINES), checkpoint + "-lines").awaitTermination()
        _write_logs(logs, f"{number}.parquet", rows[30 * (number - 1) : 30 * number])
        jobs.start_minute_traffic(store, jobs.file_stream(spark, logs, SYSTEM_LOGS), checkpoint).awaitTermination()
    assert store.table("system_logs").count() == 3
    assert as_multiset(spark_rows(jobs.current_minute_traffic(store))) == as_multiset(spark_rows(_batch_minutes(spark, rows)))
