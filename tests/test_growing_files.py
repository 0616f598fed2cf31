"""Files that grow while they are read give the records of the whole files, each once."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from reqlens.streaming.growing import finished_records
from reqlens.streaming.jobs import file_stream
from tests.test_landing import plain_records

HEADER = "ip,endpoint,status,timestamp,execution_time,rows_scanned,joins_count"
TIME = dt.datetime(2026, 1, 1)


def made_up_file(rng: random.Random) -> str:
    """A log file invented for the test, with quoted line breaks, faults and all line ends."""
    endpoints = ["/a", '"/b, c"', '"/d\r\ne ""f"""', '"/g\n"', "", '/h"i']
    lines = [HEADER] + [
        rng.choice([f"1.1.1.{i},{rng.choice(endpoints)},{rng.choice([200, 404, 999])},2025-12-31 10:00:00.{i:03d},5,,", "", "x,y"])
        for i in range(rng.randint(0, 12))]
    text = "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines)
    return text + rng.choice(["", "last,line", '1,"never closed\nx\n'])


def pieces_of(rng: random.Random, name: str, text: str) -> list[tuple]:
    cuts = sorted(rng.randint(0, len(text)) for _ in range(rng.randint(0, 15)))
    parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
    return [(name, i, part, i == len(parts), TIME) for i, part in enumerate(parts, 1)]


def test_finished_records_equal_a_plain_reader():
    rng = random.Random(8)
    for _ in range(500):
        text = "".join(rng.choices(["a", ",", ',"', '"', '""', "\n", "\r\n", "\r", "é"], k=rng.randint(0, 40)))
        assert finished_records(text, True) == (plain_records(text), "")


@pytest.fixture()
def files():
    rng = random.Random(3)
    return {f"in/{i}.csv": made_up_file(rng) for i in range(25)} | {"in/zero.csv": ""}
