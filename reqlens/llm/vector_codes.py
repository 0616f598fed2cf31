"""Product quantisation of vectors: a few bytes in place of each vector.

Components become integers, ``floor(256 * x)``, and vectors are cut into equal parts. Each
part position has a codebook, and a part is stored as the number of its nearest entry.

Integers repeat a great deal within a dimension. So for each batch and dimension the squared
differences of every distinct integer to all entries are tabulated once, and the distances
of a part are rows of these tables, added up. All sums are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
MAX_SIZE = 1 << 20  # components from here on would overflow sums of squares
BATCH = 4096  # vectors whose distances are in memory at once


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers below ``MAX_SIZE`` in size."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) < MAX_SIZE, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fits, F.lit(False))


def integers(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of ``width`` usable components as rows of integers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.floor(values.astype(np.float64) * SCALE).astype(np.int64)


def nearest(rows: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row's parts, the lower of equals, and the squared distances.

    ``codebooks`` has the axes part, entry and place within the part.
    """
    parts, entries, width = codebooks.shape
    codes = np.empty((len(rows), parts), np.uint8)
    errors = np.empty((len(rows), parts), np.int64)
    for part in range(parts):
        distances = np.zeros((len(rows), entries), np.int64)
        for place in range(width):
            values, numbers = np.unique(rows[:, part * width + place], return_inverse=True)
            table = (values[:, None] - codebooks[part, :, place]) ** 2
            distances += table[numbers]
        codes[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances.min(axis=1)
    return codes, errors


def _blocks(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), BATCH):
        yield integers(vectors.slice(start, BATCH), width)


def _part_sums(df: DataFrame, vector: Column, codebooks: np.ndarray) -> pd.DataFrame:
    """For each part, entry and place the sum over the entry's parts; their number is at place -1.

    Every task adds up its own rows, so that the result and each task's share of it are as
    small as the codebooks.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for rows in _blocks(batch.column(0), parts * width):
                codes, _ = nearest(rows, codebooks)
                for part in range(parts):
                    values = rows[:, part * width : (part + 1) * width]
                    np.add.at(sums[part], codes[:, part], np.pad(values, ((0, 0), (0, 1)), constant_values=1))
        part, entry, place = np.nonzero(sums)
        names = ["part", "entry", "place", "total"]
        columns = [part, entry, np.where(place == width, -1, place), sums[part, entry, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    found = df.select(vector).mapInArrow(add_up, "part long, entry long, place long, total long")
    return found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toPandas()


def fit_codebooks(
    df: DataFrame, id_column: str, vector_column: str, parts: int = 16, entries: int = 64, rounds: int = 2
) -> np.ndarray:
    """Codebooks after some rounds of k-means, started from the vectors with the smallest ids.

    Of repeated ids the smaller vector comes first. The first vector sets the length, which
    must be a multiple of ``parts``; vectors of another length are left out. Each round
    assigns all parts and replaces every entry by the mean of its parts, rounded down;
    entries without parts stay. Without a usable vector the codebooks have no entries.
    """
    vector = F.col(vector_column)
    kept = df.where(usable(vector))
    first = kept.select(vector.alias("v")).orderBy(id_column, vector).limit(min(entries, 256)).toArrow()
    if not len(first):
        return np.empty((parts, 0, 0), np.int64)
    vectors = first.column("v").combine_chunks()
    length = len(vectors[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    same = pa.array([len(v) == length for v in vectors])
    codebooks = integers(vectors.filter(same), length).reshape(-1, parts, length // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = _part_sums(kept.where(F.size(vector) == length), vector, codebooks)
        counts = sums[sums["place"] < 0].set_index(["part", "entry"])["total"]
        totals = np.zeros_like(codebooks)
        at = sums[sums["place"] >= 0]
        totals[at["part"], at["entry"], at["place"]] = at["total"]
        for (part, entry), count in counts.items():
            codebooks[part, entry] = totals[part, entry] // count
    return codebooks


def encode_vectors(vector: Column | str, codebooks: np.ndarray) -> Column:
    """A vector's ``code``, one byte for each part, and its ``error``, the squared distances added up.

    Null for vectors that are not usable or have another length than the codebooks.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    parts, entries, width = codebooks.shape
    fits = usable(vector) & (F.size(vector) == parts * width) & F.lit(entries > 0)

    @F.arrow_udf("code binary, error long")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in columns:
            present = vectors.is_valid()
            codes, errors = [], []
            for rows in _blocks(vectors.filter(present), parts * width):
                found, distances = nearest(rows, codebooks)
                codes += [row.tobytes() for row in found]
                errors += distances.sum(axis=1).tolist()
            places = iter(zip(codes, errors))
            pairs = [next(places) if p else (None, None) for p in present.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([c for c, _ in pairs], pa.binary()), pa.array([e for _, e in pairs], pa.int64())],
                ["code", "error"])

    return encode(F.when(fits, vector))


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' integers in the order part, entry, place, with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
