"""Language-model scoring with a probabilistic suffix tree over words.

The tree holds contexts of any length: runs of words after which the next word is
distributed otherwise than after the next shorter run. Each word of a text is scored in the
longest context that the tree has for what stands before it. Words outside the training
texts share one probability, that of meeting a new word.

The tree is a table that grows with the training texts, a row for each run of words. A
text's score is the sum of its runs' rows, so texts are scored by a join. Only the most
frequent runs, whose keys would be hot in it, are looked up in memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.llm.common import release_memory, shuffles_dropped, stored, text_batches, text_slices

MIN_COUNT = 5  # occurrences of a context with its next word
MIN_GAIN = 5.0  # nats by which a next word's count must diverge from what the shorter context gives
PRIOR = 5.0  # weight of the shorter context's distribution, in words
FREQUENT_RUNS = 1_000_000  # that every executor gets; rarer ones are joined
STRETCH_WORDS = 3  # from runs of this length on, only stretches of texts that hold them are read
FILTER_LEVELS = 21  # halvings of the largest filter of runs, whose slots have 64 bits each

END = b"\n"  # a token behind the last word; no word holds it


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def numbered_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of distinct tokens, each token as a number in them, and each text's number of tokens.

    The tokens are those of ``tokens_of``, found for all texts at once. An end, number 0,
    stands before each text too and is not counted.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    coded = words.dictionary_encode()
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # white space at an edge leaves an empty word
    stops = np.append(0, pc.list_value_length(split).to_numpy(zero_copy_only=False).cumsum())
    sizes = np.diff(np.append(0, real.cumsum())[stops]) + 1
    ids = np.zeros(sizes.sum() + len(sizes), np.int64)
    # two ends stand between the words of one text and the next
    places = np.arange(len(ids) - 2 * len(sizes)) + np.repeat(2 * np.arange(len(sizes)) + 1, sizes - 1)
    ids[places] = coded.indices.to_numpy()[real] + 1
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, (END, *distinct)), np.uint64, len(distinct) + 1)
    return hashes, ids, sizes


def run_hashes(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hashes of runs, from those of each run without its last word and without its first."""
    mixed = (context ^ (context >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + shorter
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _run_hash(context: pa.Array, shorter: pa.Array) -> pa.Array:
    context, shorter = (a.to_numpy(zero_copy_only=False).view(np.uint64) for a in (context, shorter))
    return pa.array(run_hashes(context, shorter).view(np.int64))


def run_filter(runs: DataFrame) -> Broadcast:
    """Bits that are set for every ``run``, and by chance for some others.

    Executors get them once, for all steps that use them; the driver keeps no copy in Python.

    There is a slot of 64 bits for each run, up to a fixed size. When most bits of the largest
    filter are set it spares less work, but no run is lost.
    """
    levels = min(FILTER_LEVELS, runs.count().bit_length())
    bit = f"shiftleft(1L, int(shiftrightunsigned(run, {levels}) & 63))"
    found = runs.groupBy(F.expr(f"int(run & {(1 << levels) - 1})").alias("slot")).agg(F.expr(f"bit_or({bit})").alias("bits")).toArrow()
    bits = np.zeros(1 << levels, np.int64)
    bits[found["slot"].to_numpy()] = found["bits"].to_numpy()
    shared = runs.sparkSession.sparkContext.broadcast(bits.view(np.uint64))
    del found, bits
    release_memory()
    return shared


def _passes(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    shift = (runs >> np.uint64(len(bits).bit_length() - 1)) & np.uint64(63)
    return (bits[(runs & np.uint64(len(bits) - 1)).astype(np.int64)] >> shift) & np.uint64(1) == 1


def longer_runs(hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of two words, then of three and so on, whose shorter runs all pass ``filters``.

    Each length gives the places where runs end, and the runs without their last and their first word.
    """
    starts = np.cumsum(sizes + 1) - sizes - 1
    inner = np.ones(len(ids), bool)
    inner[starts] = False  # what ends here has nothing before it in its text
    runs, places = hashes[ids], np.arange(len(ids))
    for bits in filters:
        known = np.zeros(len(ids), bool)
        known[places[_passes(bits, runs[places])]] = True
        places = np.flatnonzero(known[1:] & known[:-1] & inner[1:]) + 1
        context, shorter = runs[places - 1], runs[places]
        yield places, context, shorter
        runs[places] = run_hashes(context, shorter)


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """How often each token occurs in ``docs``: its hash as ``word``, and ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in counts), np.uint64, len(counts)).view(np.int64)
            numbers = np.fromiter(counts.values(), np.int64, len(counts))
            for i in range(0, len(hashes), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(hashes[i : i + 100_000]), pa.array(numbers[i : i + 100_000])], ["word", "count"])
            counts.clear()

        for batch in batches:
            for texts in text_batches(batch.column(0)):
                for value in texts:
                    counts.update(tokens_of(value))
                if len(counts) > 700_000:
                    yield from rows()
        yield from rows()

    return docs.select(F.col(text)).mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _sequences(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts as ``numbered_tokens`` gives them, or stretches of token hashes in the same form."""
    if pa.types.is_list(column.type):
        hashes = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        yield hashes, np.arange(len(hashes)), pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64) - 1
    else:
        yield from map(numbered_tokens, text_slices(column))


def count_runs(tokens: DataFrame, filters: list[Broadcast]) -> DataFrame:
    """How often runs one word longer than the last filter's occur: ``context``, ``shorter``, ``count``.

    These are hashes of the run without its last and without its first word. ``tokens`` has
    one column, of texts or of stretches.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sequences in _sequences(batch.column(0)):
                *_, (_, context, shorter) = longer_runs(*sequences, [f.value for f in filters])
                yield pa.RecordBatch.from_arrays([pa.array(context.view(np.int64)), pa.array(shorter.view(np.int64))], ["context", "shorter"])

    found = tokens.mapInArrow(runs, "context long, shorter long")
    return found.groupBy("context", "shorter").agg(F.count("*").alias("count")).where(F.col("count") >= MIN_COUNT)


def cut_stretches(hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray, filters: list[np.ndarray]) -> pa.ListArray:
    """Hashes of the tokens in each stretch of runs one word longer than the last filter's.

    Each such run lies in one stretch, and so does every longer run made of them.
    """
    *_, (places, _, _) = longer_runs(hashes, ids, sizes, filters)
    breaks = np.flatnonzero(np.diff(places) != 1) + 1
    first = places[np.append(0, breaks)] - len(filters) if len(places) else places
    last = places[np.append(breaks, len(places)) - 1] if len(places) else places
    lengths = last - first + 1
    offsets = np.append(0, lengths.cumsum())
    tokens = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], lengths)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[ids[tokens]].view(np.int64)))


def find_stretches(tokens: DataFrame, filters: list[Broadcast]) -> DataFrame:
    """The stretches of all texts that can hold runs longer than the last filter's."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sequences in _sequences(batch.column(0)):
                yield pa.RecordBatch.from_arrays([cut_stretches(*sequences, [f.value for f in filters])], ["tokens"])

    return tokens.mapInArrow(find, "tokens array<long>")


def grow_tree(training: DataFrame, text: str, words: DataFrame) -> tuple[list[DataFrame], list[Broadcast]]:
    """The tree's runs with ``count`` and ``gain``, in tables by length, and filters of runs by length.

    ``words`` are single words as ``run`` with ``count`` and probability ``p``. A context lists
    the next words that diverge: their counts are not those that the next shorter context
    would give. Listed runs are in turn the contexts of the next length, until nothing
    diverges any more. Over the runs in a text, ``gain`` adds up to what contexts add to its
    log10 probability. A run can have two rows: as a context, and as a context with its next word.
    """
    run_hash = F.arrow_udf(_run_hash, "long")
    runs = words.where(F.col("count") >= MIN_COUNT)
    tree, filters, tokens = [], [run_filter(runs)], training.select(F.col(text))
    while True:
        if len(filters) == STRETCH_WORDS:
            tokens = stored(find_stretches(tokens, filters))
        # a word follows each run but one that ends a text, which is no context
        totals = runs.select(F.col("run").alias("context"), F.col("count").alias("total"))
        bases = runs.select(F.col("run").alias("shorter"), F.col("p").alias("base"))
        pairs = count_runs(tokens, filters).join(totals, "context").join(bases, "shorter")
        pairs = pairs.withColumn("p", (F.col("count") + PRIOR * F.col("base")) / (F.col("total") + PRIOR))
        saved = F.col("count") * F.log(F.col("p") / F.col("base")) - F.col("total") * (F.col("p") - F.col("base"))
        runs = stored(pairs.where(saved >= MIN_GAIN).withColumn("run", run_hash("context", "shorter")))
        if runs.isEmpty():
            return tree, filters
        filters.append(run_filter(runs))
        others = F.max("total") - F.sum("count")
        free = F.greatest(1 - F.sum("base"), F.lit(1e-9))
        # factor on the shorter context's probability, for words that are not listed
        rest = F.log10((others / free + PRIOR) / (F.max("total") + PRIOR))
        contexts = runs.groupBy("context").agg(F.max("total").alias("seen"), rest.alias("rest"))
        tree += [
            contexts.select(F.col("context").alias("run"), F.col("seen").alias("count"), F.col("rest").alias("gain")),
            runs.join(contexts, "context").select("run", "count", (F.log10(F.col("p") / F.col("base")) - F.col("rest")).alias("gain")),
        ]


@dataclass
class Model:
    """The most frequent runs, and what all runs have in common."""

    runs: pd.Index  # their hashes; it finds many at once
    words: np.ndarray  # count of a single word; 0 for longer runs
    gains: np.ndarray
    tokens: int
    distinct: int
    new: float  # probability that a token is a new word


def fit_model(training: DataFrame, text: str) -> tuple[DataFrame, Model, list[Broadcast]]:
    """All runs as ``run``, ``count``, ``words`` and ``gain``, and what executors get of them.

    The last are filters, of single words and of the tree's longer runs, by length.
    """
    words = stored(count_words(training, text))
    tokens, distinct, once = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count(F.when(F.col("count") == 1, 1))
    ).first()
    # below 1, also if every word occurs once; without training texts all words are new
    new = min((once + 1) / (tokens + 1), 1 - 1 / (tokens + 2)) if tokens else 1.0
    share = (1 - new) / max(1, tokens)
    tree, filters = grow_tree(training, text, words.select(F.col("word").alias("run"), "count", (F.col("count") * F.lit(share)).alias("p")))
    single = words.select(F.col("word").alias("run"), "count", F.lit(0.0).alias("gain"), F.col("count").alias("words"))
    runs = reduce(DataFrame.union, [part.withColumn("words", F.lit(0).cast("long")) for part in tree], single)
    runs = stored(runs.groupBy("run").agg(*[f(c).alias(c) for f, c in ((F.max, "count"), (F.max, "words"), (F.sum, "gain"))]))
    # the most frequent runs are found by classes of counts, without sorting all
    grade = F.floor(8 * F.log2("count"))
    grades = runs.groupBy(grade.alias("grade")).agg(F.count("*").alias("size")).orderBy(F.desc("grade")).collect()
    fitting = [g.grade for g, size in zip(grades, accumulate(g.size for g in grades)) if size <= FREQUENT_RUNS]
    frequent = runs.where(grade >= fitting[-1] if fitting else F.lit(False)).select("run", "words", "gain").toArrow()
    hashes, counts, gains = (frequent[c].to_numpy() for c in ("run", "words", "gain"))
    return runs, Model(pd.Index(hashes), counts, gains, tokens, distinct, new), filters


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to ``docs``.

    The model learns from every text of ``training``. ``score`` is its log10 probability of
    the text, in which all words that it has not seen are one. ``base_score`` sums
    log10((c+1)/(N+V+1)) over the text's tokens, for a token's count c, N training tokens
    and V distinct ones. ``n_known`` counts tokens with c > 0. A null or empty text is its
    end alone. Without training texts all words are new and the scores are 0. ``docs`` must
    have no column of these names.
    """
    with shuffles_dropped(docs.sparkSession):
        runs, model, filters = fit_model(training, text)
    odds, train_tokens = (1 - model.new) / model.new / max(1, model.tokens), model.tokens
    shared = docs.sparkSession.sparkContext.broadcast(model)
    del model
    release_memory()
    scorer = _scorer(shared, filters)
    scored = stored(docs.withColumn("_scored", scorer(F.col(text))).drop(text).withColumn("_row", F.monotonically_increasing_id()))
    for done in (shared, *filters):
        done.destroy()
    # runs outside the frequent ones have few occurrences each, so no key of this join is hot
    rare = scored.select("_row", F.explode("_scored.rare").alias("run")).join(runs, "run")
    is_word = F.col("words") > 0
    rare = rare.groupBy("_row").agg(
        F.count(F.when(is_word, 1)).alias("_known"),
        F.sum(F.log10(F.col("words") + 1.0)).alias("_base"),
        F.sum(F.col("gain") + F.when(is_word, F.log10(F.col("words") * F.lit(odds))).otherwise(0.0)).alias("_gain"),
    )
    nothing = F.lit(0.0)
    return scored.join(rare, "_row", "left").select(
        *[F.col(f"`{c}`") for c in docs.columns if c != text],
        F.col("_scored.tokens").alias("n_tokens"),
        (F.col("_scored.known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("_scored.base") + F.coalesce("_base", nothing)).alias("base_score"),
        (F.col("_scored.score") + F.coalesce("_gain", nothing)).alias("score"),
    )


def _scorer(shared: Broadcast, filters: list[Broadcast]):
    """Scores texts as if runs outside the frequent ones were new, and lists those runs."""

    @F.arrow_udf("tokens long, known long, base double, score double, rare array<long>")
    def score(columns: pa.Array) -> pa.Array:
        bits = [f.value for f in filters]
        parts = [_score_batch(shared.value, bits, texts) for texts in text_slices(columns)]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
        fields = [pa.concat_arrays(part) for part in zip(*parts)] if parts else [pa.array([], k) for k in kinds]
        return pa.StructArray.from_arrays(fields, ["tokens", "known", "base", "score", "rare"])

    return score


def _score_batch(model: Model, filters: list[np.ndarray], texts: pa.Array) -> list[pa.Array]:
    hashes, ids, sizes = numbered_tokens(texts)
    text_of = np.repeat(np.arange(len(texts)), sizes + 1)
    inner = np.append(False, text_of[1:] == text_of[:-1])  # all but the ends before texts
    place = model.runs.get_indexer(hashes.view(np.int64))
    known = place >= 0
    counts = np.where(known, model.words[place] if len(model.runs) else 0, 0)
    root = np.log10(np.where(known, (1 - model.new) * counts / max(1, model.tokens), model.new))
    root += np.where(known, model.gains[place] if len(model.runs) else 0, 0)
    base = np.log10((counts + 1.0) / (model.tokens + model.distinct + 1.0))
    tokens, owners = ids[inner], text_of[inner]
    total = lambda owner, values: np.bincount(owner, values, len(texts))
    scores = total(owners, root[tokens])
    rare = ~known[tokens]
    listed, listed_in = [hashes[tokens[rare]]], [owners[rare]]
    for (places, context, shorter), listed_runs in zip(longer_runs(hashes, ids, sizes, filters[:-1]), filters[1:]):
        runs = run_hashes(context, shorter)
        stored = _passes(listed_runs, runs)
        runs, owner = runs[stored], text_of[places[stored]]
        place = model.runs.get_indexer(runs.view(np.int64))
        scores += total(owner[place >= 0], model.gains[place[place >= 0]])
        listed.append(runs[place < 0])
        listed_in.append(owner[place < 0])
    owner = np.concatenate(listed_in)
    offsets = np.append(0, np.bincount(owner, minlength=len(texts)).cumsum())
    return [
        pa.array(sizes),
        pa.array(total(owners, known[tokens]).astype(np.int64)),
        pa.array(total(owners, base[tokens])),
        pa.array(scores),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(listed)[np.argsort(owner, kind="stable")].view(np.int64))),
    ]
