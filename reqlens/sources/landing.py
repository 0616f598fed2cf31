"""Reading raw CSV files of a landing folder as numbered records.

Large files are cut into splits, which different tasks read, so a task sees lines without
knowing whether an earlier line left a quoted field open. Reading takes two passes:

1. Each task sums up the splits it reads: whether a quote is open at the end, and how many
   records start, for both possible beginnings. Chained file by file, the sums give every
   split's true beginning and first record number.
2. Each task then cuts its splits into records. A record that runs over the edge of a split
   leaves as pieces, which are joined by their record number.

Whether a line opens or closes a quote is found by regular expressions of Spark; tasks only
combine these answers, a batch of lines at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.functions.parsing import leaves_quote_open
from reqlens.sources.store import written_once


def _lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Lines with the ``path`` of their file and the place of their split (``block``) in it.

    Line feeds, carriage returns and both together end a line. Lines of a split keep their
    order within a task.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def _bare(path: str) -> str:
    return path.removeprefix("file://").removeprefix("file:")


def _root(folder: str, name_root: str | None) -> str:
    return _bare(name_root if name_root is not None else folder.rstrip("/").rsplit("/", 1)[0]).rstrip("/") + "/"


def _file_name(path: Column, root: str) -> Column:
    """A file's path below ``root``; Spark gives paths in URL encoding, but for plus signs."""
    plain = F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), r"^file:(//)?", "")
    return F.when(plain.startswith(root), F.substring(plain, len(root) + 1, 1 << 30)).otherwise(plain)


def landing_file_names(spark: SparkSession, folder: str, pattern: str = "*.csv", name_root: str | None = None) -> DataFrame:
    """``file_name`` of every file below ``folder``, those without a byte included."""
    root = _root(folder, name_root)
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    names = [_bare(unquote(path)).removeprefix(root) for path in reader.text(folder).inputFiles()]
    return spark.createDataFrame([(name,) for name in names], "file_name string")


def read_landing_lines(spark: SparkSession, folder: str, pattern: str, name_root: str | None = None) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``line`` of files in which quotes mean nothing."""
    return _numbered(_lines(spark, folder, pattern), F.lit(False), F.lit(False), _root(folder, name_root))


def read_landing_files(spark: SparkSession, folder: str, pattern: str = "*.csv", name_root: str | None = None) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``line`` of every CSV record under ``folder``.

    A field in double quotes may hold line breaks, which become line feeds; if its quote
    never closes, it runs to the end of the file. A final line break starts no record, and
    an empty file has none. ``file_name`` is the file's path relative to ``name_root``
    (default: ``folder``'s parent, so names keep the landing folder's own name).
    """
    opens = leaves_quote_open(F.col("line"))
    stays = F.coalesce(leaves_quote_open(F.concat(F.lit('"'), "line")), F.lit(False))
    return _numbered(_lines(spark, folder, pattern), opens, stays, _root(folder, name_root))


def _numbered(lines: DataFrame, opens: Column, stays: Column, root: str) -> DataFrame:
    """Records of ``lines``, given whether a quote is open behind a line that starts outside
    (``opens``) or within a quoted field (``stays``)."""
    lines = lines.select("path", "block", F.xxhash64("path", "block").alias("split"), opens.alias("opens"), stays.alias("stays"), "line")
    sums = lines.drop("line").mapInArrow(
        _sum_up, "path string, block long, opens boolean, stays boolean, outside long, inside long")
    pieces = written_once(lines.mapInArrow(
        _cut_records(_beginnings(sums)), "path string, record long, block long, whole boolean, line string"))
    whole = pieces.where("whole").select("path", "record", "line")
    over_edges = pieces.where("not whole").groupBy("path", "record").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line"))), lambda p: p["line"]), "\n").alias("line"))
    return whole.unionByName(over_edges).select(
        _file_name(F.col("path"), root).alias("file_name"), F.col("record").alias("line_no"), "line")


def open_quotes(opens: np.ndarray, stays: np.ndarray, begins: bool) -> np.ndarray:
    """Whether a quote is open before each line and behind the last, if one ``begins`` open or not.

    A line sets the state, keeps it or turns it over. So the state behind a line is what the
    last line to set it said, turned over as often as lines since then do.
    """
    turns = np.cumsum(opens & ~stays) % 2 == 1
    setter = np.maximum.accumulate(np.where(opens == stays, np.arange(len(opens)), -1))
    behind = np.where(setter >= 0, opens[setter] ^ turns[setter], begins) ^ turns
    return np.concatenate([[begins], behind])


def _runs(splits: np.ndarray) -> list[tuple[int, int]]:
    """Where the lines of each split start and end within a batch."""
    edges = [0, *(np.flatnonzero(np.diff(splits)) + 1).tolist(), len(splits)]
    return list(zip(edges, edges[1:])) if len(splits) else []


def _flags(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).astype(bool)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each split: the state behind it and the records that start in it, for both beginnings."""
    split, found = None, {}
    for batch in batches:
        splits, opens, stays = batch.column("split").to_numpy(), _flags(batch, "opens"), _flags(batch, "stays")
        for start, stop in _runs(splits):
            if splits[start] != split:
                if found:
                    yield pa.RecordBatch.from_pylist([found])
                split = splits[start]
                found = {"path": batch.column("path")[start].as_py(), "block": batch.column("block")[start].as_py(),
                         "opens": False, "stays": True, "outside": 0, "inside": 0}
            for state, count in (("opens", "outside"), ("stays", "inside")):
                states = open_quotes(opens[start:stop], stays[start:stop], found[state])
                found[state] = bool(states[-1])
                found[count] += int((~states[:-1]).sum())
    if found:
        yield pa.RecordBatch.from_pylist([found])


def _beginnings(sums: DataFrame) -> dict[int, tuple[bool, int]]:
    """For each split but the first of its file: whether it begins in a quoted field, and the records before it.

    Only files of several splits count, so this is a few bytes for each split of a large file.
    """
    several = sums.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct(
            "block", "opens", "stays", "outside", "inside", F.xxhash64("path", "block").alias("split")))).alias("splits"),
    ).where(F.size("splits") > 1).select("splits")
    found = {}
    for row in several.toLocalIterator():
        is_open, records = False, 0
        for split in row.splits:
            found[split.split] = is_open, records
            records += split.inside if is_open else split.outside
            is_open = split.stays if is_open else split.opens
    return found


def _cut_records(beginnings: dict[int, tuple[bool, int]]):
    """A function that cuts lines into records; those that cross the edge of a split are not ``whole``."""

    def piece(origin: tuple, record: int, whole: bool, lines: list[str]) -> pa.RecordBatch:
        path, block = origin
        return pa.RecordBatch.from_pylist(
            [{"path": path, "record": record, "block": block, "whole": whole, "line": "\n".join(lines)}])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, origin, is_open, record, begun = None, (), False, 0, True
        held: list[str] = []  # lines of a record that is open at the end of a batch
        for batch in batches:
            splits, opens, stays = batch.column("split").to_numpy(), _flags(batch, "opens"), _flags(batch, "stays")
            for start, stop in _runs(splits):
                if splits[start] != split:
                    if held:
                        yield piece(origin, record, False, held)
                    split, held = splits[start], []
                    origin = batch.column("path")[start].as_py(), batch.column("block")[start].as_py()
                    is_open, record = beginnings.get(int(split), (False, 0))
                    begun = not is_open  # whether the current record started in this split
                states = open_quotes(opens[start:stop], stays[start:stop], is_open)
                lines = batch.column("line").slice(start, stop - start)
                firsts = np.flatnonzero(~states[:-1])
                head = int(firsts[0]) if len(firsts) else len(lines)
                if head:
                    held += lines.slice(0, head).to_pylist()
                    if not states[head]:
                        yield piece(origin, record, begun, held)
                        held = []
                is_open = bool(states[-1])
                if not len(firsts):
                    continue
                begun = True
                ends = np.append(firsts[1:], len(lines))
                if is_open:  # the last record goes on
                    held = lines.slice(int(firsts[-1])).to_pylist()
                    ends = ends[:-1]
                offsets = pa.array(np.append(firsts[:1], ends).astype(np.int32))
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
                n = len(texts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([origin[0]] * n, pa.string()), pa.array(record + 1 + np.arange(n)),
                    pa.array(np.full(n, origin[1], np.int64)), pa.array(np.ones(n, bool)), texts,
                ], ["path", "record", "block", "whole", "line"])
                record += len(firsts)
        if held:
            yield piece(origin, record, False, held)

    return cut
