"""Removal of passages that occur more than once in a corpus.

Every run of a few consecutive sentences is hashed, and sentences that lie in a repeated run
are removed everywhere but where the run occurs first. Sentences go as a whole or stay.

The hashes alone are counted first, which needs no places. Those that repeat set bits in a
filter of fixed size; places are then gathered only for runs that the filter lets through, and
compared exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.llm.common import checkpointed, free_name, row_key, text_batches

SENTENCES = 2  # consecutive sentences in a run, at least
MIN_WORDS = 30  # runs of short sentences go on until they have so many
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15  # in one bitmap of Spark's bitmap functions
COMMON = 1000  # runs with more than this fraction of all places are joined by broadcast

_END = re.compile(r"[.!?]+\s+|[。！？]+\s*|\n\s*")
_FACTOR = 0x9E3779B97F4A7C15
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def sentences(text: str) -> list[str]:
    """Cut a text into sentences; joined, they are the text."""
    ends = [m.end() for m in _END.finditer(text)]
    found, start = [], 0
    for end in [*ends, len(text)]:
        sentence = text[start:end]
        start = end
        if sentence:
            found.append(sentence)
    return found


def word_counts(text: str, parts: list[str]) -> list[int]:
    """Words in each part of a text; in scripts without spaces, ten characters count as three."""
    counts = [len(p.split()) for p in parts]
    if text.isascii() or not _UNSPACED.search(text):
        return counts
    return [max(c, -(-3 * len(_UNSPACED.findall(p)) // 10)) for c, p in zip(counts, parts)]


def run_ends(counts: list[int]) -> np.ndarray:
    """Where the run that starts at each sentence ends, from the sentences' numbers of words.

    The last sentences, behind which the text is too short for a run, have none.
    """
    before = np.concatenate([[0], np.cumsum(counts)])
    ends = np.maximum(np.arange(len(counts)) + SENTENCES, np.searchsorted(before, before[:-1] + MIN_WORDS))
    return ends[ends <= len(counts)]


def run_hashes(text: str) -> np.ndarray:
    """A hash for the run that starts at each sentence."""
    parts = sentences(text)
    ends = run_ends(word_counts(text, parts))
    if not len(ends):
        return np.zeros(0, np.int64)
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(p.lower().split())) for p in parts], np.uint64)
    # a run is the sum of its hashes, each times the factor's power of its place in the run
    up, down = (np.cumprod(np.array([1] + [f] * len(parts), np.uint64)) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1])])
    runs = (sums[ends] - sums[: len(ends)]) * down[: len(ends)]
    return (runs ^ (runs >> np.uint64(29))).view(np.int64)


def _found_runs(repeated: np.ndarray | None = None) -> Callable[[pa.Array], pa.Array]:
    """A function that gives each text's runs, or only those whose bit in ``repeated`` is set."""

    def hashes(text: str) -> list[dict]:
        runs = run_hashes(text)
        starts = np.arange(len(runs))
        if repeated is not None:
            bits = runs & (FILTER_BITS - 1)
            starts = np.flatnonzero(repeated[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
        return [{"start": s, "run": r} for s, r in zip(starts.tolist(), runs[starts].tolist())]

    def find(texts: pa.Array) -> pa.Array:
        found = [hashes(t) if t else None for batch in text_batches(texts) for t in batch]
        return pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("run", pa.int64())])))

    return find


def _hashes_only(texts: pa.Array) -> pa.Array:
    return pa.array([run_hashes(t) if t else None for batch in text_batches(texts) for t in batch], pa.list_(pa.int64()))


def _repeated_runs(texts: DataFrame) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits, in which every hash that occurs twice has its bit set."""
    run = F.explode(F.arrow_udf(_hashes_only, "array<long>")("text")).alias("run")
    repeated = texts.select(run).groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bit = F.col("run").bitwiseAND(FILTER_BITS - 1)
    bitmaps = repeated.groupBy(F.shiftright(bit, 15).alias("part")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(BITMAP_BITS - 1)).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in bitmaps.toLocalIterator():
        start = row.part * BITMAP_BITS // 8
        found[start : start + BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return found


def _later_places(places: DataFrame, place: Column) -> DataFrame:
    """The places of repeated runs but for the first of each."""
    runs = places.groupBy("run").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
    runs = checkpointed(runs.where(~F.col("first").eqNullSafe(F.col("last"))).select("run", "first", "n"))
    total = runs.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * COMMON > total  # true of less than COMMON runs
    common = F.broadcast(runs.where(is_common).select("run", "first"))
    others = places.join(F.broadcast(runs.where(is_common).select("run")), "run", "left_anti")
    joined = places.join(common, "run").unionByName(others.join(runs.where(~is_common).select("run", "first"), "run"))
    return joined.where(~place.eqNullSafe(F.col("first")))


def _without(texts: pa.Array, starts: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, first in zip(texts.to_pylist(), starts.to_pylist()):
        if text is None or first is None:
            kept.append(text)
            removed.append(0)
            continue
        parts = sentences(text)
        bounds = np.zeros(len(parts) + 1, np.int64)
        np.add.at(bounds, first, 1)
        np.add.at(bounds, run_ends(word_counts(text, parts))[first], -1)
        gone = np.cumsum(bounds[:-1]) > 0
        kept.append("".join(p for p, g in zip(parts, gone.tolist()) if not g))
        removed.append(int(gone.sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])


def remove_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text: str = "text", removed: str | None = None) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``.

    A run of two sentences (more until it has 30 words, compared in lower case and without
    regard to white space) that occurs more than once stays where it occurs first: in the
    lowest id, then the earliest place. Rows equal in id and text are one document and lose
    the same sentences. Null and empty texts stay as they are; a text that is a whole copy
    becomes empty. ``removed`` names a column for the number of sentences removed; it takes
    the place of a column of that name.
    """
    key = row_key(id_column, text)
    repeated = _repeated_runs(docs.select(F.col(text).alias("text")))
    runs = F.arrow_udf(_found_runs(repeated), "array<struct<start: long, run: long>>")
    without = F.arrow_udf(_without, "text string, removed long")
    # rows repeated as a whole have the same places, so they do not repeat each other's runs
    places = docs.select(*key, F.inline(runs(F.col(text))))
    later = _later_places(places, F.struct("id", "text_hash", "start"))
    starts = later.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("start")).alias("starts"))
    id_, hash_, found, out = (free_name(docs, n) for n in ("id_", "hash_", "starts_", "out_"))
    starts = starts.select(F.col("id").alias(id_), F.col("text_hash").alias(hash_), F.col("starts").alias(found))
    keyed = docs.withColumn(out, key[1])
    joined = keyed.join(starts, keyed[id_column].eqNullSafe(starts[id_]) & (keyed[out] == starts[hash_]), "left")
    changed = F.when(F.col(found).isNotNull(), F.col(text))
    cut = joined.withColumn(out, without(changed, F.col(found)))
    columns = [
        F.when(F.col(found).isNotNull(), F.col(out)["text"]).otherwise(F.col(text)).alias(c) if c == text else F.col(f"`{c}`")
        for c in docs.columns if removed is None or c.lower() != removed.lower()
    ]
    return cut.select(*columns, *([F.col(out)["removed"].alias(removed)] if removed else []))
