"""Near duplicates, repeated passages and fingerprints against brute force, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reqlens.llm import span_dedup
from reqlens.llm.near_duplicates import LEVELS, TREES, drop_near_duplicates, match_prefixes, near_duplicates, ngrams, prefix_length, roots
from reqlens.llm.span_dedup import remove_repeated_spans, sentences
from reqlens.llm.weighted_sampling import fingerprint_texts, likeness


def made_up_texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(1)
    words = [a + b for a in "bcdfghlmnprst" for b in ("a", "en", "or", "ith")]
    text = lambda n: [draw.choice(words) for _ in range(n)]
    rows: list = [(i, " ".join(text(draw.randrange(20, 120)))) for i in range(40)]
    for base in range(6):  # near copies with some words replaced
        for _ in range(8):
            copy = rows[base][1].split()
            for _ in range(draw.randrange(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(200, rows[3][1]), (201, rows[3][1].upper() + "!"), (202, ""), (203, None), (204, "two words"), (205, "two words"), (None, "lone row here"), (7, rows[7][1]), (7, rows[7][1])]
    return rows


def test_prefixes_shorten_until_the_recall_is_met():
    assert prefix_length(0.8, 0.5) > prefix_length(0.8, 0.999) > prefix_length(0.5, 0.999)


@pytest.mark.parametrize("sides", [1, 2])
def test_shortened_prefixes_connect_all_alike_sketches(sides):
    draw = np.random.default_rng(5)
    for count in (1, 2, 7, 150):
        # made-up sketches: variants of a few, in which up to half of the values differ
        bases = draw.integers(0, 256, (4, TREES * LEVELS), np.uint8)
        sketches = bases[draw.integers(0, 4, count)]
        changed = draw.random(sketches.shape) < draw.random((count, 1)) * 0.5
        sketches = np.where(changed, draw.integers(0, 256, sketches.shape, np.uint8), sketches)
        upper = draw.integers(0, sides, count) == 1
        alike = (sketches[:, None] == sketches[None]).sum(axis=2) >= 96
        if upper.any() and not upper.all():
            alike &= upper[:, None] != upper
        found = match_prefixes(sketches, 3, 5, 96, upper)
        assert (found == roots(count, *np.nonzero(alike))).all()


def test_links_and_classes_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, size int")
    found = sorted(((r.id is None, r.id, r.class_id, r.n_links) for r in near_duplicates(docs).collect()), key=str)
    sets = [set(ngrams(t).tolist()) for _, t in rows]
    alike = [[bool(a and b) and len(a & b) / len(a | b) >= 0.8 for b in sets] for a in sets]
    expected = []
    for i, (own, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            at = todo.pop()
            new = [j for j in range(len(rows)) if alike[at][j] and j not in seen]
            seen.update(new)
            todo += new
        ids = [rows[j][0] for j in seen]
        expected.append((own is None, own, None if None in ids else min(ids), sum(alike[i]) - alike[i][i]))
    assert found == sorted(expected, key=str)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({(e[2], e[1]) if not rows[i][1] else e[2] for i, e in enumerate(expected)})


def test_near_duplicates_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0 and drop_near_duplicates(docs).count() == 0


def test_repeated_passages_stay_once(spark):
    draw = random.Random(2)
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "theta", "zeta", "iota"]
    sentence = lambda: " ".join(draw.choice(words) for _ in range(9)).capitalize() + ". "
    passage = "".join(sentence() for _ in range(6))
    own = ["".join(sentence() for _ in range(5)) for _ in range(4)]
    rows = [(2, own[0] + passage + own[1]), (1, own[2] + passage), (3, passage), (4, own[3]), (5, None), (6, ""), (4, own[3])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, run string").withColumn("GONE", F.lit(7))
    found = {r.doc_id: (r.text, r.gone) for r in remove_repeated_spans(docs, removed="gone").collect()}
    assert found == {1: (own[2] + passage, 0), 2: (own[0] + own[1], 6), 3: ("", 6), 4: (own[3], 0), 5: (None, 0), 6: ("", 0)}
    assert remove_repeated_spans(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "One. Two! Three?\n\nFour", "no end", "w " * 100, "  . ! \n", "一。二。"])
def test_sentences_join_to_the_text(text):
    assert "".join(sentences(text)) == text


def test_fingerprints_estimate_generalised_jaccard(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    pairs = []
    for changed in (0, 20, 80, 200, 400):
        one = [draw.choice(words) for _ in range(400)]
        other = one[changed:] + [draw.choice(words) + "x" for _ in range(changed)]
        pairs += [(one, other)] * 1
    rows = [(f"{side}{k}", " \n".join(pair[side])) for k, pair in enumerate(pairs) for side in (0, 1)] + [("n", None), ("e", " ")]
    texts = spark.createDataFrame(rows, "key string, text string")
    prints = {r.key: r.fingerprint for r in fingerprint_texts(texts, ["key"]).collect()}
    assert "n" not in prints and "e" not in prints
    estimates = spark.createDataFrame([(k, prints[f"0{k}"], prints[f"1{k}"]) for k in range(len(pairs))] + [(9, "", ""), (10, None, prints["00"])], "k int, a string, b string")
    found = {r.k: r.near for r in estimates.select("k", likeness("a", "b").alias("near")).collect()}
    for k, (one, other) in enumerate(pairs):
        a, b = Counter(one), Counter(other)
        assert abs(found[k] - (a & b).total() / (a | b).total()) < 0.2
    assert found[0] == found[9] == 1.0 and found[10] == 0.0


def plain_removal(rows: list[tuple[int, str | None]]) -> dict[int, str | None]:
    """Each text without its repeated runs, by the definition."""
    found, spans = {}, []
    for number, text in sorted((i, t) for i, t in rows if t):
        parts = re.findall(r".+?(?:[.!?]+\s+|\n\s*|\Z)", text, re.S)
        plain = [" ".join(p.lower().split()) for p in parts]
        for start in range(len(parts)):
            stop = start + 2
            while stop <= len(parts) and sum(len(p.split()) for p in plain[start:stop]) < 30:
                stop += 1
            if stop <= len(parts):
                spans.append((tuple(plain[start:stop]), number, start, stop))
                found.setdefault(spans[-1][0], (number, start))
    gone = {(n, i) for run, n, start, stop in spans if found[run] != (n, start) for i in range(start, stop)}
    cut = {}
    for number, text in rows:
        parts = re.findall(r".+?(?:[.!?]+\s+|\n\s*|\Z)", text or "", re.S)
        cut[number] = None if text is None else "".join(p for i, p in enumerate(parts) if (number, i) not in gone)
    return cut


@pytest.mark.parametrize("common", [1000, 2])
def test_removal_equals_the_definition(spark, monkeypatch, common):
    monkeypatch.setattr(span_dedup, "COMMON", common)
    draw = random.Random(12)
    # made-up sentences of 1 to 45 words, drawn so often that runs of them repeat
    pool = [" ".join(f"w{draw.randrange(90)}" for _ in range(draw.choice([1, 5, 9, 12, 45]))) for _ in range(9)]
    rows = [(i, "".join(draw.choice(pool) + draw.choice([". ", ".\n", ".  "]) for _ in range(draw.randrange(12)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, rows[3][1]), (903, rows[3][1].upper()), (904, "x " * 50_000 + "end. "), (905, pool[0] + ". " + pool[1])]
    expected = plain_removal(rows)
    assert 20 < sum(len(t or "") < len(r[1] or "") for r, t in zip(rows, expected.values())) < 150
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string").repartition(5)
    cut = remove_repeated_spans(docs).collect()
    assert len(cut) == len(rows) + 5
    assert all(r.text == expected[r.doc_id] for r in cut)


def test_passages_without_spaces(spark):
    # made-up texts that share three sentences
    shared = "春天来了，山上的花都开了。孩子们在河边唱歌跳舞放风筝。老人坐在树下慢慢地喝着热茶。" * 3
    docs = spark.createDataFrame([(1, "第一篇文章从这里开始。" + shared), (2, "另一篇说的是别的事情。" + shared)], "doc_id long, text string")
    cut = {r.doc_id: r.text for r in remove_repeated_spans(docs).collect()}
    assert cut == {1: "第一篇文章从这里开始。" + shared, 2: "另一篇说的是别的事情。"}
