"""Near-duplicate documents: a join on the Jaccard similarity of their word n-grams.

Candidates come from a forest of prefix tries over MinHash signatures. In each tree,
documents that share a whole path are compared first, by their sketches. Prefixes are then
shortened, hash by hash, for documents not yet in one class, until the target recall is met.
Candidate classes are verified on the exact n-gram sets. Links are counted where they are found, so a group of n
near copies never becomes n² rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.llm.common import checkpointed, group_starts, row_key, text_batches, whole_groups, word_hashes

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999  # of pairs at the threshold; more similar ones are found more surely
TREES = 20
LEVELS = 8  # hashes on the longest path of a tree
SLACK = 0.2  # sketches may fall this far below the threshold: over six standard deviations
BLOCK_ROWS = 512  # documents of a group that are compared with as many others at a time
BLOCK_NGRAMS = 1_000_000

_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 31, TREES * LEVELS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, TREES * LEVELS, np.uint32)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix whose matches in any tree reach ``recall`` for pairs at ``similarity``.

    Prefixes need never be shortened beyond it.
    """
    length = LEVELS
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of five words, in lower case, without punctuation.

    A shorter text is one run; a text without words has none.
    """
    words = _WORD.findall(text.lower()) if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = word_hashes(words)
    count = max(1, len(hashes) - NGRAM_WORDS + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(min(NGRAM_WORDS, len(hashes))):
        runs = (runs ^ (runs >> np.uint64(31))) * _MIX + hashes[k : k + count]
    return np.unique(runs * _MIX)


def signature(grams: np.ndarray) -> np.ndarray:
    """The least value of the n-grams under each hash function."""
    folded = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(folded), 2048):
        part = folded[start : start + 2048]
        np.minimum(least, (_FACTORS[:, None] * part + _SHIFTS[:, None]).min(axis=1), out=least)
    return least


def trie_nodes(least: np.ndarray, length: int) -> np.ndarray:
    """For each tree, a number for the node that the signature's first ``length`` hashes lead to."""
    paths = least.reshape(TREES, LEVELS)[:, :length].astype(np.uint64)
    nodes = np.arange(TREES, dtype=np.uint64)
    for level in range(length):
        nodes = (nodes ^ (nodes >> np.uint64(29))) * _MIX + paths[:, level]
    return (nodes * _MIX).view(np.int64)


def _sign(length: int):
    @F.arrow_udf("content long, size long, nodes array<long>, sketch binary")
    def sign(texts: pa.Array) -> pa.Array:
        rows = []
        for batch in text_batches(texts):
            for text in batch:
                grams = ngrams(text)
                if len(grams):
                    least = signature(grams)
                    content = np.uint64(xxhash.xxh64_intdigest(grams.tobytes())).astype(np.int64)
                    rows.append((content, len(grams), trie_nodes(least, length), least.astype(np.uint8).tobytes()))
                else:
                    rows.append((None, 0, None, None))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        columns = list(zip(*rows)) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["content", "size", "nodes", "sketch"])

    return sign


def in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Members of groups, copied so that any two of a group meet in one block pair.

    Groups of one are dropped. ``low`` and ``high`` name the pair, ``block`` a member's own
    block. Small groups are a single block; a large one is spread over many tasks.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_rows"), F.sum("size").alias("_size")).where("_rows > 1")
    blocks = F.ceil(F.greatest(F.col("_rows") / BLOCK_ROWS, F.col("_size") / BLOCK_NGRAMS)).cast("int")
    placed = members.join(sizes.select(group, blocks.alias("_blocks")), group)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("content", F.lit(3)), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    paired = placed.withColumn("_other", other)
    paired = paired.withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
    keys = [group, "low", "high"]
    return paired.drop("_blocks", "_other").repartition(*keys).sortWithinPartitions(*keys)


def roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the first item that it is linked to over any path."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _sides(low: int, high: int, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (np.arange(len(block)),) * 2 if low == high else (np.flatnonzero(block == low), np.flatnonzero(block == high))


def _alike(sketches: np.ndarray, one: np.ndarray, two: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of the rows ``one`` with the rows ``two`` that have ``least`` or more values in common."""
    for i in range(0, len(one), 64):
        equal = (sketches[one[i : i + 64], None] == sketches[None, two]).sum(axis=2, dtype=np.uint16)
        x, y = np.nonzero(equal >= least)
        yield one[i + x], two[y]


def match_prefixes(sketches: np.ndarray, tree: int, length: int, least: int, upper: np.ndarray) -> np.ndarray:
    """For each document below one node of a tree, the first one that alike sketches connect it to.

    All share the first ``length`` hashes of their paths. Matches start at whole paths. At
    each shorter prefix, only documents outside a branch's largest class are compared with the
    others, so that a large group of copies is not compared again. If ``upper`` is true for
    some documents and false for others, only such pairs are compared.
    """
    count = len(sketches)
    root = np.arange(count)
    paths = np.zeros(count, np.uint64)
    for level in range(length, LEVELS):
        paths = (paths << np.uint64(8)) | sketches[:, tree * LEVELS + level]
    mixed = upper.any() and not upper.all()
    for _ in range(length, LEVELS + 1):
        order = np.argsort(paths, kind="stable")
        pairs = [(np.arange(count), root)]
        for branch in np.split(order, np.flatnonzero(np.diff(paths[order])) + 1):
            classes, sizes = np.unique(root[branch], return_counts=True)
            if len(classes) > 1:
                others = branch[root[branch] != classes[sizes.argmax()]]
                if mixed:
                    for side in (True, False):
                        pairs += _alike(sketches, others[upper[others] == side], branch[upper[branch] != side], least)
                else:
                    pairs += _alike(sketches, others, branch, least)
        root = roots(count, *map(np.concatenate, zip(*pairs)))
        if not root.any():
            break
        paths >>= np.uint64(8)
    return root


def _screen(similarity: float, length: int):
    least = int((similarity - SLACK) * TREES * LEVELS)

    def screen(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["node", "low", "high"]
        for frame in whole_groups(frames, keys):
            starts = group_starts(frame, keys)
            sketches = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(len(frame), -1)
            content, tree = frame["content"].to_numpy(), frame["tree"].to_numpy()
            upper = (frame["block"] > frame["low"]).to_numpy()
            first = np.concatenate([
                a + match_prefixes(sketches[a:b], tree[a], length, least, upper[a:b]) for a, b in zip(starts[:-1], starts[1:])
            ])
            moved = np.flatnonzero(first != np.arange(len(frame)))
            yield pd.DataFrame({"a": content[moved], "b": content[first[moved]]})

    return screen


def common_ngrams(sets: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets ``one`` with the sets ``two``."""
    if len(sets) == 2:
        return np.array([[len(np.intersect1d(sets[i], sets[j], assume_unique=i != j)) for j in two] for i in one])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    column = np.concatenate([[0], np.cumsum(grams[1:] != grams[:-1])])
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.concatenate([[0], np.cumsum(column[1:] != column[:-1])]) if len(column) else column
    common = np.zeros((len(one), len(two)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held[one] @ held[two].T
    if one is two or len(one) == len(sets):
        common[np.arange(len(one)), np.arange(len(one))] = [len(s) for s in sets]
    return common


def _verify(similarity: float):
    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["component", "low", "high"]
        for frame in whole_groups(frames, keys):
            starts = group_starts(frame, keys)
            content, block, copies = (frame[c].to_numpy() for c in ("content", "block", "copies"))
            low, high, texts = frame["low"].to_numpy(), frame["high"].to_numpy(), frame["text"].to_numpy()
            root_of, links = content.copy(), np.zeros(len(frame), np.int64)
            for a, b in zip(starts[:-1], starts[1:]):
                sets = [ngrams(t) for t in texts[a:b]]
                one, two = _sides(low[a], high[a], block[a:b])
                if not len(one) or not len(two):
                    continue
                common = common_ngrams(sets, one, two).astype(np.float64)
                sizes = np.array([len(s) for s in sets], np.float64)
                linked = common / (sizes[one][:, None] + sizes[two] - common) >= similarity
                if low[a] == high[a]:
                    np.fill_diagonal(linked, False)
                links[a + one] += linked @ copies[a:b][two]
                if low[a] != high[a]:
                    links[a + two] += linked.T @ copies[a:b][one]
                x, y = np.nonzero(linked)
                root_of[a:b] = content[a:b][roots(b - a, one[x], two[y])]
            yield pd.DataFrame({"content": content, "root": root_of, "links": links})

    return verify


def connect(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): ``node`` and ``component``, its least node.

    Each round links every node to the least one it knows of, its larger neighbours first
    and then its smaller ones, until nothing changes. Least nodes may be missing.
    """
    edges = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(least, "a")
        edges = smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.toDF("a", "b"))
        edges = checkpointed(edges.distinct())
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if seen == state:
            return edges.toDF("node", "component")
        state = seen


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``text_hash``, ``class_id``, ``class_text``, ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of five-word runs is at
    least ``similarity``; classes are what links connect. ``class_id`` and ``class_text`` are
    the id and the text hash of the class's first document, by id. ``n_links`` counts the
    other rows linked to a row, copies included. A text without words is linked to nothing.
    """
    length = prefix_length(similarity)
    signed = docs.select(*row_key(id_column, text), _sign(length)(F.col(text)).alias("s"))
    rows = checkpointed(signed.select("id", "text_hash", "s.*"))
    # documents with equal n-grams are one text from here on
    texts = rows.where("size > 0").groupBy("content").agg(
        F.min(F.struct("id", "text_hash")).alias("first"), F.count("*").alias("copies"),
        F.first("size").alias("size"), F.first("nodes").alias("nodes"), F.first("sketch").alias("sketch"),
    )
    texts = checkpointed(texts)

    placed = texts.select("content", F.posexplode("nodes").alias("tree", "node"))
    shared = placed.groupBy("node").count().where("count > 1").select("node")
    members = placed.join(shared, "node").join(texts.select("content", "sketch", F.lit(1).alias("size")), "content")
    candidates = in_blocks(members, "node").mapInPandas(_screen(similarity, length), "a long, b long")
    components = connect(candidates)
    components = components.union(components.select("component", "component")).distinct().toDF("content", "component")

    found = components.join(texts.select("content", "first", "copies", "size"), "content")
    source = docs.select(*row_key(id_column, text), F.col(text).alias("text"))
    same = F.col("first.id").eqNullSafe(source["id"]) & (F.col("first.text_hash") == source["text_hash"])
    # rows repeated as a whole would bring their text more than once
    found = found.join(source, same).groupBy("content", "component", "copies", "size").agg(F.first("text").alias("text"))
    verified = checkpointed(in_blocks(found, "component").mapInPandas(_verify(similarity), "content long, root long, links long"))

    links = verified.groupBy("content").agg(F.sum("links").alias("links"))
    classes = connect(verified.select(F.col("content").alias("a"), F.col("root").alias("b"))).toDF("content", "class")
    known = texts.select("content", "first", "copies").join(links, "content", "left").join(classes, "content", "left")
    known = known.withColumn("class", F.coalesce("class", "content"))
    firsts = known.groupBy("class").agg(F.min("first").alias("class_first"))
    known = known.join(firsts, "class").select("content", "class_first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.struct("id", "text_hash")
    return rows.join(known, "content", "left").select(
        "id", "text_hash",
        F.coalesce("class_first", own)["id"].alias("class_id"), F.coalesce("class_first", own)["text_hash"].alias("class_text"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the first by id.

    Texts without words all stay. Rows that repeat a document as a whole are dropped too.
    """
    classes = near_duplicates(docs, id_column, text, similarity)
    kept = classes.where(F.col("id").eqNullSafe(F.col("class_id")) & (F.col("text_hash") == F.col("class_text")))
    kept = kept.select(F.col("id").alias("_kept_id"), F.col("text_hash").alias("_kept_text")).distinct()
    id_, hash_ = row_key(id_column, text)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), id_.alias("_id"), hash_.alias("_hash"))
    rows = rows.join(kept, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_text")), "left_semi")
    return rows.groupBy("_id", "_hash").agg(F.first("_row").alias("_row")).select("_row.*")
