"""The command line runs a report end to end in its own process."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import data_dir


def test_report_command():
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    out = subprocess.run(
        [sys.executable, "-m", "reqlens", "report", "total_requests", "--tables", data_dir("sf0.001")],
        capture_output=True, text=True, env=env, timeout=300,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "total_requests" in out.stdout and "3442" in out.stdout


def test_store_commands(scratch_dir):
    import pyarrow.parquet as pq

    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    landing = os.path.join(scratch_dir, "landing")
    rows = pq.read_table(os.path.join(data_dir("sf0.001"), "log_lines.parquet")).to_pylist()
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, lines in files.items():
        path = os.path.join(landing, os.path.basename(name))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(text for _, text in sorted(lines)) + "\n")
    store = os.path.join(scratch_dir, "store")

    def run(*args):
        out = subprocess.run([sys.executable, "-m", "reqlens", *args], capture_output=True, text=True,
                             env=env, timeout=600, cwd=root)
        assert out.returncode == 0, out.stderr[-2000:]
        return out.stdout

    assert "version 1" in run("attach", "--store", store, "--tables", data_dir("sf0.001"))
    out = run("load", "--store", store, "--folder", landing)
    assert "Completed successfully" in out and out.count("landing/") == len(files)
    assert "archive_completed" in run("retention", "--store", store)
    assert "feed_kpi_summary" in run("feeds", "--store", store)
    assert "rows loaded" in run("reload", "--store", store, "--folder", landing)
    assert "system_logs_archive" in run("import", "--store", store + "-2", "--tables", data_dir("sf0.001"))
    assert "recovered" in run("reprocess", "--store", store + "-2")
