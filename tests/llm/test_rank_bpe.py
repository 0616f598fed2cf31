"""Byte-level BPE by a rank file agrees with the tokenizer library and decodes to the same bytes."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from reqlens.llm import rank_bpe
from reqlens.llm.encoding import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# made up for the test: texts in which pieces meet in odd ways
ODD = [None, "", " ", "it's we'll 'sun ''s 't's \t's", "a  b \n\n c　d ", "\x1c\x00 \x00", "1²½ ³x", "<|endoftext|>",
       "漢字かな交じり文" * 50, "x" * 5000, "'" * 999, " " * 3000 + "x", "👍🏽 é é", "a" * 70_000 + " b" * 70_000]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as file:
        ranks = rank_bpe.parse_ranks(file.read())
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string")


def test_tokens_equal_the_librarys(spark, path, library):
    rng = random.Random(5)
    signs = ["a", "s", "t", "re", "'", "'", "ll", "d", " ", " ", "\n", "\t", "7", "é", "漢", "!", "\0", "\r\n"]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)] + ODD
    tokens = frame(spark, texts).repartition(3).select("id", "text", rank_bpe.encode_bytes("text", path).alias("t"))
    for row in tokens.select("*", rank_bpe.decode_bytes("t", path).alias("back")).collect():
        text = row.text or ""
        assert row.t.ids == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
        lengths = [len(library.decode_single_token_bytes(i)) for i in row.t.ids]
        assert row.t.ends == np.cumsum(lengths).tolist()


def test_round_trip_in_one_function(spark, path, library):
    trip = frame(spark, ODD).select("text", rank_bpe.encode_and_decode("text", path).alias("t"))
    for row in trip.collect():
        assert row.t.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.t.decoded) == (row.text or "").encode()


def test_empty_table(spark, path):
    assert frame(spark, []).select(rank_bpe.encode_and_decode("text", path)).count() == 0
    assert frame(spark, []).select(rank_bpe.encode_bytes("text", path)).collect() == []


def test_running_products_of_long_inputs():
    functions, table = rank_bpe._functions()
    steps = np.random.default_rng(3).integers(0, 7, 10_000).astype(np.uint8)
    products = rank_bpe.running_products(steps, table)
    state = rank_bpe.FRESH
    for step, product in zip(steps, products):
        state = functions[step][state]
        assert functions[product][rank_bpe.FRESH] == state
