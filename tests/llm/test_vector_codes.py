"""Vector codes agree with plain loops over exact integers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from reqlens.llm.vector_codes import codebooks_digest, encode_vectors, fit_codebooks

NAN, INF = float("nan"), float("inf")


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def plain_codes(rows, parts, entries, rounds):
    """Codebooks, and id to (code, error), by the definition."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [(i, [v[p * width : (p + 1) * width] for p in range(parts)]) for i, v in kept]
    books = [[list(v[p]) for _, v in cut[:entries]] for p in range(parts)]

    def find(part, p):
        return min(range(len(books[p])), key=lambda e: (distance(part, books[p][e]), e))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for _, v in cut:
                groups.setdefault(find(v[p], p), []).append(v[p])
            for e, members in groups.items():
                books[p][e] = [sum(c) // len(members) for c in zip(*members)]
    found = {}
    for i, v in cut:
        code = [find(v[p], p) for p in range(parts)]
        found[i] = bytes(code), sum(distance(v[p], books[p][e]) for p, e in enumerate(code))
    return books, found


@pytest.mark.parametrize("steps", [2, 1000])
def test_codes_equal_plain_loops(spark, steps):
    rng = random.Random(steps)
    rows = [(i, [rng.randint(-steps, steps) / 512 for _ in range(8)]) for i in range(300)]  # few steps: many ties
    rows += [(-1, None), (-2, [0.5] * 7 + [NAN]), (-3, [0.5] * 7 + [None]), (-4, [INF] * 8), (-5, [])]
    df = spark.createDataFrame(rows, "id long, v array<float>").repartition(5).withColumn("code", F.lit("kept"))
    books, expected = plain_codes(rows, 4, 16, 2)
    codebooks = fit_codebooks(df, "id", "v", parts=4, entries=16)
    assert codebooks.tolist() == books
    coded = df.select("id", "code", encode_vectors("v", codebooks).alias("c")).collect()
    assert {r.id: (bytes(r.c.code), r.c.error) for r in coded if r.c and r.c.code is not None} == expected
    assert len(coded) == len(rows)


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None), (2, [NAN] * 8)]):
        df = spark.createDataFrame(rows, "id long, v array<float>")
        codebooks = fit_codebooks(df, "id", "v", parts=4)
        assert codebooks.size == 0
        assert df.select(encode_vectors("v", codebooks).alias("c")).where("c.code is not null").count() == 0


def test_vectors_that_cannot_be_cut(spark):
    with pytest.raises(ValueError, match="equal parts"):
        fit_codebooks(spark.createDataFrame([(1, [0.5] * 7)], "id long, v array<double>"), "id", "v", parts=4)


def test_fewer_vectors_than_entries_and_repeated_ids(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.25, -0.001])], "id long, v array<double>")
    codebooks = fit_codebooks(df, "id", "v", parts=2)
    assert codebooks.tolist() == [[[64], [128]], [[-1], [256]]]
    assert codebooks_digest(codebooks) == "9913f1c5059d8d64bc92a27844e5fae9fb84699582b9e965206bcb36b25715a7"
