"""Phrases whose words stand together far more often than chance would have it.

Phrases grow by one word a round. A phrase can only be frequent if the phrases without its
first and without its last word are, so each round looks for such phrases alone. Those of the
round before go to all tasks as double-array tries; a state is a place in two arrays, and the
next word leads from ``state`` to ``base[state] + word`` if ``check`` names ``state`` there.
numpy moves the states of all positions of a batch of texts forward together, word by word.
Where a position and the next one both end in a known phrase, the two make up a candidate,
which is counted; tasks send their counts and Spark adds them up.

A trie holds at most ``SHARD`` phrases. More phrases are dealt over several tries, each of
which goes through the texts once, so that memory stays bounded whatever the corpus holds.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.llm.common import shuffles_dropped, stored, text_batches, word_hashes

SHARD = 500_000  # phrases in one trie
NO_LANGUAGE = "und"
BATCH_BYTES = 1 << 20  # of text whose words are in memory at once
TRIES = 64  # places tried for the children of a state before places are passed for good

BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase runs across these
BLANKS = b" \t"

_KINDS = np.zeros(256, np.uint8)
_KINDS[list(BLANKS)] = 1
_KINDS[list(BREAKS)] = 2
_SPACED = bytes.maketrans(BREAKS + BLANKS, b" " * len(BREAKS + BLANKS))


@dataclass
class Words:
    """The words of some texts in order: which distinct word each is, and the piece it stands in."""

    distinct: list[bytes]
    numbers: np.ndarray
    pieces: np.ndarray


def split_words(texts: list[str]) -> Words:
    """Words in lower case (only A-Z have one here), cut at blanks; pieces end at breaks and texts."""
    joined = "\n".join(texts).encode().lower()
    kinds = _KINDS[np.frombuffer(joined, np.uint8)]
    starts = np.flatnonzero((kinds == 0) & (np.append(np.uint8(1), kinds[:-1]) != 0))
    words = np.empty(len(starts), object)
    words[:] = joined.translate(_SPACED).split()
    numbers, distinct = pd.factorize(words)
    return Words(list(distinct), numbers, np.cumsum(kinds == 2)[starts])


@dataclass
class Trie:
    """Phrases of one language as a double array."""

    words: dict[bytes, int] = field(default_factory=dict)
    base: np.ndarray | None = None
    check: np.ndarray | None = None
    ids: np.ndarray | None = None  # of the phrase that ends in a state


def build_trie(phrases: Iterable[tuple[str, int]]) -> Trie:
    """A trie of phrases of equally many words, given with their ids.

    Phrases are held as numbers in arrays, so that memory stays near that of the trie.
    """
    trie = Trie()
    spelled, phrase_ids = array("i"), array("q")
    for phrase, phrase_id in phrases:
        spelled.extend([trie.words.setdefault(w, len(trie.words) + 1) for w in phrase.encode().split(b" ")])
        phrase_ids.append(phrase_id)
    codes = np.array(spelled).reshape(len(phrase_ids), -1)
    order = np.lexsort(codes.T[::-1])
    codes = codes[order]
    states = np.zeros(len(codes), np.int32)  # of each phrase's first words
    differs = np.append(True, np.zeros(len(codes) - 1, bool))
    taken = bytearray(b"\1")
    levels = []
    for column in codes.T:
        differs[1:] |= column[1:] != column[:-1]
        children = np.flatnonzero(differs)
        parents, letters = states[children], column[children]
        offsets = _place_children(taken, parents, letters)
        levels.append((parents, offsets, offsets + letters))
        states = (offsets + letters)[np.cumsum(differs) - 1]
    size = len(taken) + len(trie.words)  # no word leads past the end
    trie.base, trie.check, trie.ids = np.full(size, -1, np.int32), np.full(size, -1, np.int32), np.zeros(size, np.int64)
    for parents, offsets, slots in levels:
        trie.base[parents] = offsets
        trie.check[slots] = parents
    trie.ids[states] = np.array(phrase_ids)[order]
    return trie


def _place_children(taken: bytearray, parents: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The offset of each child's parent; children of one parent are neighbours, in ascending order."""
    starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
    sizes = np.diff(np.append(starts, len(parents)))
    offsets = np.empty(len(starts), np.int32)
    several = np.flatnonzero(sizes > 1)
    passed = largest = 0
    for family in several[np.argsort(-sizes[several], kind="stable")].tolist():
        codes = letters[starts[family] : starts[family] + sizes[family]].tolist()
        if 4 * len(codes) <= largest or not largest:  # gaps too narrow for larger families may hold these
            passed, largest = 0, len(codes)
        offset, passed = _free_offset(taken, codes, passed)
        offsets[family] = offset
        taken.extend(bytes(max(0, offset + codes[-1] + 1 - len(taken))))
        for code in codes:
            taken[offset + code] = 1
    # an only child fits any free slot; its parent's offset may be negative
    alone = np.flatnonzero(sizes == 1)
    free = np.flatnonzero(np.frombuffer(bytes(taken), np.uint8) == 0)[: len(alone)]
    slots = np.append(free, np.arange(len(alone) - len(free)) + len(taken))
    taken.extend(bytes(len(alone) - len(free)))
    np.frombuffer(taken, np.uint8)[slots] = 1
    offsets[alone] = slots - letters[starts[alone]]
    return np.repeat(offsets, sizes)


def _free_offset(taken: bytearray, codes: list[int], passed: int) -> tuple[int, int]:
    """An offset from ``passed`` on at which the slots of all ``codes`` are free, and where to look next time.

    Slots past the end are free. Crowded places are passed for good, so that the search stays
    short, but never for the end at once: families of rare words would leave it all but empty.
    """
    first, rest = codes[0], codes[1:]
    size, tries = len(taken), 0
    slot = taken.find(0, first + passed)
    while slot >= 0:
        offset = slot - first
        for code in rest:
            if offset + code < size and taken[offset + code]:
                break
        else:
            return offset, passed
        tries += 1
        if tries % TRIES == 0:
            passed = offset
        slot = taken.find(0, slot + 1)
    return max(size - first, passed), passed


def phrase_states(trie: Trie, words: Words, length: int) -> np.ndarray:
    """For each word, the state of the phrase of ``length`` words that starts there, or -1."""
    codes = np.array([trie.words.get(w, 0) for w in words.distinct], np.int64)[words.numbers]
    places = np.arange(max(len(codes) - length + 1, 0))
    places = places[words.pieces[places] == words.pieces[places + length - 1]]
    states = np.zeros(len(places), np.int64)
    for step in range(length):
        code = codes[places + step]
        following = trie.base[states] + code
        known = (code > 0) & (trie.check[following] == states)
        places, states = places[known], following[known]
    found = np.full(len(codes), -1)
    found[places] = states
    return found


def longer_phrases(trie: Trie, words: Words, length: int, complete: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates made of a phrase of the trie and the word behind it: phrase id, word, count.

    If the trie is ``complete``, the phrase that starts one word later must be in it too.
    """
    states = phrase_states(trie, words, length)
    places = np.flatnonzero(states[:-length] >= 0) if len(states) > length else np.empty(0, np.int64)
    places = places[words.pieces[places] == words.pieces[places + length]]
    if complete:
        places = places[states[places + 1] >= 0]
    pairs = states[places] * len(words.distinct) + words.numbers[places + length]
    candidates, numbers = np.unique(pairs, return_inverse=True)
    counts = np.bincount(numbers, minlength=len(candidates))
    state, word = np.divmod(candidates, max(len(words.distinct), 1))
    return trie.ids[state], word, counts


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of columns ``language`` and ``text``, some texts of one language at a time."""
    for batch in batches:
        languages = batch.column(0)
        for language in languages.unique().to_pylist():
            texts = batch.column(1).filter(pc.equal(languages, language))
            for some in text_batches(texts, BATCH_BYTES):
                yield language, split_words([t for t in some if t])


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each language has each word; a null word stands for all words together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _by_language(batches):
            counts = np.bincount(words.numbers, minlength=len(words.distinct)).tolist()
            yield pa.RecordBatch.from_arrays([
                pa.array([language] * (len(counts) + 1), pa.string()),
                pa.array([*words.distinct, None], pa.binary()).cast(pa.string()),
                pa.array([*counts, sum(counts)], pa.int64()),
            ], ["language", "phrase", "a"])

    counted = texts.mapInArrow(count, "language string, phrase string, a long")
    return counted.groupBy("language", "phrase").agg(F.sum("a").alias("a"))


def _hashes(words: pa.Array) -> pa.Array:
    return pa.array(word_hashes(words.to_pylist()).view(np.int64))


def build_tries(phrases: DataFrame) -> dict[str, Trie]:
    """A trie for each language of ``language``, ``phrase`` and ``id``."""
    rows = phrases.select("language", "phrase", "id").toArrow()

    def listed(language: str) -> Iterator[tuple[str, int]]:
        for batch in rows.filter(pc.equal(rows["language"], language)).to_batches(10_000):
            yield from zip(batch["phrase"].to_pylist(), batch["id"].to_pylist())

    return {language: build_trie(listed(language)) for language in rows["language"].unique().to_pylist()}


def _counted(texts: DataFrame, shared: Broadcast, length: int, complete: bool) -> DataFrame:
    """Counts of the candidates that the texts hold, as ``first`` (phrase id) and ``next`` (place of a word's hash).

    ``shared`` holds the tries and the ascending hashes of all frequent words. Places take
    less room in a shuffle than hashes do.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries, frequent = shared.value
        for language, words in _by_language(batches):
            if language in tries and words.distinct:
                ids, word, counts = longer_phrases(tries[language], words, length, complete)
                hashes = word_hashes(words.distinct).view(np.int64)
                places = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1).astype(np.int32)
                known = (frequent[places] == hashes)[word]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[known]), pa.array(places[word[known]]), pa.array(counts[known])], ["first", "next", "a"])

    return texts.mapInArrow(count, "first long, next int, a long").groupBy("first", "next").agg(F.sum("a").alias("a"))


def frequent_phrases(
    df: DataFrame, text_column: str, language_column: str, min_count: int, max_words: int
) -> tuple[list[DataFrame], DataFrame]:
    """For each number of words the phrases found ``min_count`` times or more, and each language's words in all.

    The columns are ``language``, ``phrase``, ``id`` (a number) and ``a``, its count.
    Words are compared by 64-bit hashes where a phrase meets its next word. The driver holds
    one shard of phrases at a time, and 8 bytes for each frequent word.
    """
    texts = df.select(
        F.coalesce(F.col(language_column).cast("string"), F.lit(NO_LANGUAGE)).alias("language"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    context = df.sparkSession.sparkContext
    identity = F.monotonically_increasing_id()  # small numbers take little room in a shuffle
    counts = _word_counts(texts)
    counts = stored(counts.where((F.col("a") >= min_count) | F.col("phrase").isNull()))
    totals = counts.where("phrase is null").select("language", F.col("a").alias("n"))
    words = stored(counts.where(F.col("phrase").isNotNull() & (F.col("a") >= min_count)).select("*", identity.alias("id")))
    levels = [words]
    next_word = stored(words.select("language", F.arrow_udf(_hashes, "long")("phrase").alias("hash"), F.col("phrase").alias("word")))
    frequent = np.sort(next_word.select("hash").distinct().toArrow()["hash"].to_numpy())
    places = df.sparkSession.createDataFrame(pa.table({"next": np.arange(len(frequent), dtype=np.int32), "hash": frequent}))
    for length in range(1, max_words):
        known = levels[-1]
        shards = -(-known.count() // SHARD)
        found = []
        for shard in range(shards):
            shared = context.broadcast((build_tries(known.where(F.pmod("id", F.lit(shards)) == shard)), frequent))
            # a phrase is in one shard, so its candidates are counted in full
            total = _counted(texts, shared, length, shards == 1).where(F.col("a") >= min_count)
            firsts = known.select("language", F.col("phrase").alias("start"), F.col("id").alias("first"))
            longer = total.join(firsts, "first").join(places, "next").join(next_word, ["language", "hash"]).select(
                "language", F.concat_ws(" ", "start", "word").alias("phrase"), "a")
            found.append(stored(longer.select("*", (identity * shards + shard).alias("id"))))
            shared.destroy()
        if not found:
            break
        levels.append(reduce(DataFrame.unionAll, found))
    return levels, totals


def _part(first: int, count: Column) -> Column:
    """``count`` words of a phrase from word ``first`` on."""
    return F.concat_ws(" ", F.slice(F.split("phrase", " "), F.lit(first), count))


def _scored(candidates: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``l``, ``r`` and ``score`` of each candidate at its lowest-scoring cut, the first of equals."""
    size = F.size(F.split("phrase", " "))
    cut = candidates.select("language", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", _part(1, F.col("k")).alias("left"), F.concat_ws(" ", F.slice(F.split("phrase", " "), F.col("k") + 1, size)).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("language", F.col("phrase").alias(side), F.col("a").alias(count)), ["language", side])
    a, n, left, right = [F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")]
    score = F.call_function("div", a * n * 1000, left * right)
    best = cut.join(F.broadcast(totals), "language").groupBy("language", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("language", "phrase", "a", "n", "cut.l", "cut.r", "cut.score")


def collocations(
    df: DataFrame, text_column: str = "text", language_column: str = "lang",
    min_count: int = 100, max_words: int = 5, top: int = 2000,
) -> DataFrame:
    """Each language's ``top`` phrases of two words or more by how far they exceed chance.

    A phrase scores ``floor(1000 * a * n / (l * r))``, where ``a``, ``l`` and ``r`` count the
    phrase and the two parts of a cut and ``n`` all words of the language; its lowest-scoring
    cut counts. A phrase that never occurs outside one longer phrase is left out. A null
    language is ``und``, a null text is empty, and repeated rows count each time. Ranks run
    from 1 by score, count and phrase.
    """
    with shuffles_dropped(df.sparkSession):
        levels, totals = frequent_phrases(df, text_column, language_column, min_count, max_words)
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    size = F.size(F.split("phrase", " "))
    longer = counts.where(size > 1)
    inner = longer.select("language", "a", F.explode(F.array(_part(1, size - 1), _part(2, size - 1))).alias("phrase"))
    candidates = longer.join(inner, ["language", "phrase", "a"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of every share of a language first, so that no task sorts a whole language
    share = Window.partitionBy("language", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ranked = _scored(candidates, counts, totals).withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    return ranked.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order))).where(
        F.col("rank") <= top).select(
        "language", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
