"""Mined phrases agree with counting every phrase one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reqlens.llm import collocations as C


def plain_collocations(rows, min_count, max_words, top):
    """The result by the definition, from counts of all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, max_words + 1):
                for i in range(len(words) - k + 1):
                    counts[lang][tuple(words[i : i + k])] += 1
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p) and a >= found[p[i:j]]:
                        covered.add(p[i:j])
        n, scored = totals[lang], []
        for p, a in frequent.items():
            if p not in covered:
                cuts = [(1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(9)
    words = ["Ba", "na", "ba", "né", "漢", "x\x1cy", "a'b", "na na", "of the", "of the way"]
    rows = []
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text))
    return rows + [("en", None), ("de", ""), ("de", "... "), (None, None), ("en", "na " * 5000)] + rows[:20]


@pytest.mark.parametrize("shard", [C.SHARD, 7])
def test_equals_plain_counts(spark, monkeypatch, shard):
    monkeypatch.setattr(C, "SHARD", shard)
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    expected = plain_collocations(rows, 12, 4, 30)
    assert len(expected) > 40
    assert sorted(map(tuple, C.collocations(df, min_count=12, max_words=4, top=30).collect())) == expected


def test_without_frequent_phrases(spark):
    for rows in ([], [("en", "one two three")]):
        df = spark.createDataFrame(rows, "lang string, text string")
        assert C.collocations(df).collect() == []


def test_trie_finds_its_phrases_only():
    rng = np.random.default_rng(4)
    names = [f"w{i}" for i in range(300)]
    phrases = sorted({" ".join(names[i] for i in rng.integers(0, 300, 2)) for _ in range(3000)})
    trie = C.build_trie([(p, i) for i, p in enumerate(phrases)])
    words = C.split_words([" ".join(names[i] for i in rng.integers(0, 300, 20_000))])
    states = C.phrase_states(trie, words, 2)
    spoken = [words.distinct[i].decode() for i in words.numbers]
    for i in range(len(spoken) - 1):
        phrase = f"{spoken[i]} {spoken[i + 1]}"
        assert (phrases[trie.ids[states[i]]] == phrase) if states[i] >= 0 else phrase not in phrases


def test_trie_stays_near_the_size_of_its_phrases():
    rng = random.Random(2)
    phrases = sorted({" ".join(f"w{int(rng.paretovariate(0.5)) % 20_000}" for _ in range(3)) for _ in range(20_000)})
    trie = C.build_trie([(p, i) for i, p in enumerate(phrases)])
    prefixes = {p.rsplit(" ", k)[0] for p in phrases for k in range(3)}
    assert len(trie.check) < 2 * (len(prefixes) + len(trie.words))
