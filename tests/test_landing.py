"""Reading landing-folder CSV files back into numbered lines: an exact round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from reqlens.sources.landing import landing_file_names, open_quotes, read_landing_files
from tests.conftest import data_dir


def _write_files(root: str, scale: str) -> dict[tuple[str, int], str]:
    rows = pq.read_table(os.path.join(data_dir(scale), "log_lines.parquet")).to_pylist()
    files: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(text for _, text in sorted(lines)) + "\n")
    return {(r["file_name"], r["line_no"]): r["line"] for r in rows}


def test_round_trip_with_many_splits(spark, scratch_dir):
    expected = _write_files(scratch_dir, "sf0.01")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        folder = os.path.join(scratch_dir, "landing")
        # files are split across several tasks
        assert spark.read.option("recursiveFileLookup", "true").text(folder).rdd.getNumPartitions() > 4
        df = read_landing_files(spark, folder)
        got = {(r.file_name, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def plain_records(text: str) -> list[str]:
    """The records of a CSV file, read character by character; line breaks in quotes are line feeds."""
    records, record, state, i = [], "", "start", 0
    while i < len(text):
        c = text[i]
        if c in "\r\n":
            i += text[i : i + 2] == "\r\n"
            if state == "quoted":
                record += "\n"
            else:
                records.append(record)
                record, state = "", "start"
        else:
            if state == "quoted":
                if text[i : i + 2] == '""':
                    record, i = record + '"', i + 1
                elif c == '"':
                    state = "text"
            elif c == ",":
                state = "start"
            else:
                state = "quoted" if c == '"' and state == "start" else "text"
            record += c
        i += 1
    if state == "quoted":
        return [*records, record.removesuffix("\n")]
    return [*records, record] if record else records


@pytest.fixture()
def tiny_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_quotes_over_many_splits_equal_a_plain_reader(spark, scratch_dir, tiny_splits):
    rng = random.Random(11)
    signs = ["a", "bc", ",", ",", ',"', '",', '"', '""', "\n", "\r\n", "\r", " ", "é", "x" * 30]
    texts = {f"day {i}/a%20b+{i}.csv": "".join(rng.choices(signs, k=rng.choice([3, 60, 400]))) for i in range(40)}
    texts |= {"zero.csv": "", "breaks.csv": "\n\n\r\n", "open.csv": 'a,"b\n' + "c\n" * 300, "one.csv": "x"}
    for name, text in texts.items():
        path = os.path.join(scratch_dir, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)
    folder = os.path.join(scratch_dir, "in")
    expected = {(name, i, r) for name, text in texts.items() for i, r in enumerate(plain_records(text), 1)}
    got = [tuple(r) for r in read_landing_files(spark, folder, name_root=folder).collect()]
    assert len(got) == len(expected)
    assert set(got) == expected
    assert {r.file_name for r in landing_file_names(spark, folder, name_root=folder).collect()} == set(texts)


def test_open_quotes_equal_a_loop():
    rng = np.random.default_rng(2)
    for begins in (False, True):
        opens, stays = rng.random((2, 500)) < 0.5
        state, expected = begins, [begins]
        for if_out, if_in in zip(opens, stays):
            state = bool(if_in if state else if_out)
            expected.append(state)
        assert open_quotes(opens, stays, begins).tolist() == expected
