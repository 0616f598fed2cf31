"""Helpers shared by the text operators: bounded Arrow batches, checkpoints, grouped rows."""

from __future__ import annotations

import ctypes
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

BATCH_BYTES = 4 << 20
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_WORDS = 100_000  # words that one process remembers; common ones are soon back

_known_words: dict[str | bytes, int] = {}


def release_memory() -> None:
    """Give the memory that finished batches leave behind back to the system.

    A Python worker outlives its task and would keep it while the next stage runs.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of about ``max_bytes`` UTF-8 bytes; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
    release_memory()


def text_batches(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[list[str | None]]:
    """The same slices as lists."""
    for part in text_slices(texts, max_bytes):
        yield part.to_pylist()


def word_hashes(words: list[str] | list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word; a process remembers those of recent words."""
    if len(_known_words) > MAX_WORDS:
        _known_words.clear()
    for word in set(words).difference(_known_words):
        _known_words[word] = xxhash.xxh64_intdigest(word)
    return np.array([_known_words[w] for w in words], np.uint64)


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder: the one that ``spark.checkpoint.dir`` names.

    A session without one may only run on a single machine, where a temporary folder serves.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if shared is None and not context.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="reqlens-checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read from there."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder as Parquet, for large tables of numbers.

    It takes a fraction of a checkpoint's space, and readers get only the columns they use.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of each step as it ends; later steps read stored tables."""
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)


_kept: dict[tuple, object] = {}


def kept_in_process(build: Callable[..., T], *arguments) -> T:
    """What ``build`` makes of ``arguments``, made once in a process and used by all its tasks.

    Only the latest such thing is kept, so that a worker that goes on to another operator
    drops the words and tables of the one before.
    """
    key = build, *arguments
    if key not in _kept:
        _kept.clear()
        _known_words.clear()
        made = build(*arguments)
        _kept.clear()
        _kept[key] = made
        release_memory()
    return _kept[key]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(id_column: str, text_column: str) -> list:
    """Two columns, ``id`` and ``text_hash``, that tell documents apart.

    Rows equal in both are repeats of one document. A null id is an id like any other.
    """
    return [
        F.col(id_column).alias("id"),
        F.xxhash64(F.col(text_column), F.col(text_column).isNull()).alias("text_hash"),
    ]


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no group of equal ``keys`` is spread over two of them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame[keys].iloc[-1]
        first = int((frame[keys] == last).all(axis=1).to_numpy().argmax())
        if held and not (held[0][keys].iloc[0] == frame[keys].iloc[0]).all():
            yield pd.concat(held, ignore_index=True)
            held = []
        if first:
            yield pd.concat([*held, frame.iloc[:first]], ignore_index=True)
            held = []
        held.append(frame.iloc[first:])
    if held:
        yield pd.concat(held, ignore_index=True)


def group_starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Row numbers at which a group of equal ``keys`` starts, and the number of rows at the end."""
    values = frame[keys].to_numpy()
    changed = (values[1:] != values[:-1]).any(axis=1)
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(frame)]])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
