"""Edge cases of the language and likelihood models, on made-up texts."""

from __future__ import annotations

import math

import pytest

from reqlens.llm.language_id import has_letter
from reqlens.llm.suffix_tree import score_texts


@pytest.mark.parametrize(("text", "expected"), [("½", False), ("5² !_", False), ("12 é", True), ("漢", True), ("", False)])
def test_letters(text, expected):
    assert has_letter(text) == expected


def test_scores_are_finite_if_every_word_occurs_once(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    score = score_texts(docs, docs).first().score
    assert math.isfinite(score) and score < 0
