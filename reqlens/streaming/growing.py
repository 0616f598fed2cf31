"""Loading CSV files while they are still being written.

A growing file arrives as numbered pieces of text, cut anywhere, in any order and some more
than once. The stream keeps a state for each file: the next piece it waits for, pieces that
came early, and the text of the record that is not finished yet. As soon as a record's line
break is there, the record leaves, numbered as in the whole file.

What has been loaded is in the store: ``file_progress`` has the last record number of every
file, in the same commit as the records. Records up to that number are dropped, so a
micro-batch that runs again, or a stream that starts over with a new checkpoint, repeats none.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reqlens.config import DEFAULT_AS_OF
from reqlens.functions.times import ntz
from reqlens.operators.validation import parse_records, reject_payload
from reqlens.plans.ingest import accepted_rows, name_uuid, rejected_rows, running_offsets
from reqlens.sources.store import LogStore, stage_store, written_once
from reqlens.sources.tables import FILE_PIECES
from reqlens.streaming.jobs import file_stream, new_checkpoint

# A record with the line break that ends it: fields that are quoted, with anything behind
# the closing quote, or not, up to a comma or line break.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\r\n]*+|(?!")[^,\r\n]*+)'
_RECORD = re.compile(rf"({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\r|\n)")

STATE = ("next_piece long, last_line long, rest string, after_return boolean, complete boolean, "
         "early_numbers array<long>, early_texts array<string>, early_ends array<boolean>")
START = (1, 0, "", False, False, [], [], [])
RECORDS = "file_name string, line_no long, line string, pieces_read long, complete boolean"


def finished_records(text: str, complete: bool) -> tuple[list[str], str]:
    """The records of ``text`` whose line break is there, and the rest.

    In a ``complete`` file the rest is a record too, unless it is empty; a line break at its
    end ends the file, not a line of a quoted field.
    """
    records, place = [], 0
    while found := _RECORD.match(text, place):
        records.append(found[1])
        place = found.end()
    rest = text[place:]
    if complete and rest:
        records.append(re.sub(r"(?:\r\n|\r|\n)\Z", "", rest))
        rest = ""
    return [re.sub(r"\r\n?", "\n", r) if "\r" in r else r for r in records], rest


def read_pieces(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """New records of one file, and a row without a line that tells how far the file is read."""
    next_piece, last_line, rest, after_return, complete, numbers, texts, ends = state.get if state.exists else START
    early = dict(zip(numbers, zip(texts, ends)))
    for frame in frames:
        for number, text, end in zip(frame["piece_no"], frame["text"], frame["closed"]):
            if number >= next_piece and not complete:
                early[int(number)] = text, bool(end)
    added = []
    while next_piece in early and not complete:
        text, complete = early.pop(next_piece)
        added.append(text)
        next_piece += 1
    text = "".join(added)
    if after_return and text:  # the carriage return before it may be half a line break
        text, after_return = text.removeprefix("\n"), False
    records, rest = finished_records(rest + text, complete)
    after_return = after_return or (bool(text) and not rest and text.endswith("\r"))
    if complete:
        early = {}
    state.update((next_piece, last_line + len(records), rest, after_return, complete,
                  list(early), [t for t, _ in early.values()], [e for _, e in early.values()]))
    lines = [*range(last_line + 1, last_line + len(records) + 1), None]
    yield pd.DataFrame({
        "file_name": key[0], "line_no": pd.array(lines, "Int64"), "line": [*records, None],
        "pieces_read": next_piece - 1, "complete": complete,
    })


def load_new_records(store: LogStore, batch: DataFrame, as_of: dt.datetime) -> None:
    """Add the records of a micro-batch that the store lacks, and the audit rows of completed files."""
    tx = store.begin()
    rows = written_once(batch)
    before = tx.table("file_progress").groupBy("file_name").agg(
        F.max("last_line").alias("loaded"), F.max("complete").alias("was_complete"),
        F.sum("inserted_rows").alias("inserted_before"), F.sum("rejected_rows").alias("rejected_before"))
    files = rows.groupBy("file_name").agg(
        F.max("pieces_read").alias("pieces_read"), F.max("complete").alias("complete"),
        F.coalesce(F.max("line_no"), F.lit(0)).alias("last_line"),
    ).join(before, "file_name", "left").fillna({"loaded": 0, "was_complete": False, "inserted_before": 0, "rejected_before": 0})
    files = files.select(
        "*", name_uuid(F.concat(F.lit("growing|"), "file_name")).alias("run_id"),
        F.greatest(F.col("last_line") - F.col("loaded"), F.lit(0)).alias("size"))
    files = running_offsets(files, "size")
    parsed = written_once(
        parse_records(rows.where("line_no > 1"))
        .join(files.select("file_name", "run_id", "loaded", "offset"), "file_name").where("line_no > loaded"))
    counts = parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("inserted_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"))
    progress = written_once(files.join(counts, "file_name", "left").fillna({"inserted_rows": 0, "rejected_rows": 0}).select(
        "file_name", F.greatest("last_line", "loaded").alias("last_line"), "pieces_read", "complete",
        "inserted_rows", "rejected_rows", "run_id", "was_complete",
        (F.col("inserted_before") + F.col("inserted_rows")).alias("inserted"),
        (F.col("rejected_before") + F.col("rejected_rows")).alias("rejected")))
    stamp = ntz(as_of)
    place = F.col("offset") + F.col("line_no") - F.col("loaded")
    span = files.agg(F.sum("size")).first()[0] or 0
    for table, new_rows in (
        ("system_logs", lambda row_id: accepted_rows(parsed, row_id, stamp)),
        ("rejected_logs", lambda row_id: rejected_rows(parsed, row_id, stamp, "csv", reject_payload())),
    ):
        base = tx.next_id(table)
        tx.append(table, new_rows(base + place))
        tx.set_next_id(table, base + span + 1)
    tx.append("file_progress", progress)
    done = progress.where("complete and not was_complete")
    tx.append("run_files", done.select("run_id", "file_name"))
    tx.append("etl_metrics", done.select(
        "run_id", F.lit("csv").alias("source_type"), (F.col("inserted") + F.col("rejected")).alias("total_rows"),
        F.col("inserted").alias("inserted_rows"), F.col("rejected").alias("rejected_rows"),
        stamp.alias("load_time"), F.lit("Completed successfully").alias("notes")))
    tx.commit("growing_log_ingest", {"as_of": as_of.isoformat()})


def start_growing_ingest(
    store: LogStore, pieces: DataFrame, checkpoint: str, as_of: dt.datetime | None = None, available_now: bool = True
) -> StreamingQuery:
    """Load the records of ``pieces`` (a stream of ``FILE_PIECES``) as they complete.

    ``as_of`` is the load time of all rows; by default each micro-batch takes the clock's.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        load_new_records(store, batch, as_of or dt.datetime.now().replace(microsecond=0))

    records = pieces.groupBy("file_name").applyInPandasWithState(
        read_pieces, RECORDS, STATE, "append", GroupStateTimeout.NoTimeout)
    writer = records.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def growing_files(store: LogStore) -> DataFrame:
    """How far each growing file has been read, and the counts of its records so far."""
    return store.table("file_progress").groupBy("file_name").agg(
        F.max("complete").alias("complete"),
        F.max("pieces_read").alias("pieces_read"),
        F.sum(F.col("inserted_rows") + F.col("rejected_rows")).alias("total_rows"),
        F.sum("inserted_rows").alias("inserted_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
    ).orderBy("file_name")


def growing_log_ingest_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stream a snapshot's ``file_pieces`` into a working store seeded from the snapshot."""
    store = stage_store(spark, tables_dir)
    pieces = file_stream(spark, os.path.join(tables_dir, "file_pieces.parquet"), FILE_PIECES)
    start_growing_ingest(store, pieces, new_checkpoint(spark, "growing"), as_of).awaitTermination()
    return growing_files(store)
