"""Best-fit packing of token sequences, planned on their length histogram.

The plan is made over counts of lengths, so its cost depends on the sequence capacity and
not on the number of documents. Documents then take the planned slots by their rank among
the documents of the same length.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.llm.common import checkpointed, free_name, text_slices
from reqlens.llm.encoding import piece_encoder, read_spec

BATCH_BYTES = 16 << 20  # of text, whose distinct words are encoded once


@dataclass
class Plan:
    """Slots for items by (length, rank), as runs of equal sequences.

    A run serves the ranks from ``first_rank`` on. It fills ``sequences`` sequences, from
    ``first_sequence`` on, with one item each at ``offset``, then with a second one behind
    the first, and so on.
    """

    length: list[int] = field(default_factory=list)
    first_rank: list[int] = field(default_factory=list)
    first_sequence: list[int] = field(default_factory=list)
    sequences: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    total: int = 0

    def add(self, *run: int) -> None:
        for column, value in zip((self.length, self.first_rank, self.first_sequence, self.sequences, self.offset), run):
            column.append(value)


def plan_slots(counts: dict[int, int], capacity: int) -> Plan:
    """Best fit, longest items first: each goes where it leaves the least room."""
    plan = Plan()
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: runs of sequences
    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"an item of length {length} does not fit a sequence of {capacity}")
        left, rank = counts[length], 0
        fits = length
        while left:
            while fits < capacity and not room[fits]:
                fits += 1
            each = fits // length
            if fits < capacity:
                first, open_sequences = room[fits].pop()
            else:
                first, open_sequences = plan.total, -(-left // each)
                plan.total += open_sequences
            full = min(open_sequences, left // each)
            # full sequences take as many items as fit; one more takes what is left
            for start, number, items in ((first, full, each), (first + full, 1, left - full * each)):
                if number and 0 < items <= each and start < first + open_sequences:
                    plan.add(length, rank, start, number, capacity - fits)
                    rank += number * items
                    left -= number * items
                    room[fits - items * length].append((start, number))
                    open_sequences -= number
                    first = start + number
            if open_sequences:
                room[fits].append((first, open_sequences))
    return plan


def pack(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: a place for each item in a sequence of ``capacity``.

    ``length`` holds each item's tokens, from 1 to ``capacity``; null or other lengths are
    an error. Places are gapless from offset 0. Items of equal length are interchangeable
    and are ranked by partition first, so that no task holds all of a common length.
    """
    items = checkpointed(items)
    counts = {row[0]: row[1] for row in items.groupBy(length).count().collect()}
    if None in counts:
        raise ValueError("an item has no length")
    plan = plan_slots(counts, capacity)
    row, part, before, rank, slot = (free_name(items, n) for n in ("row_", "part_", "before_", "rank_", "slot_"))
    numbered = items.withColumn(row, F.monotonically_increasing_id()).withColumn(part, F.shiftright(row, 33))
    earlier = Window.partitionBy(length).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy(length, part).agg(F.count("*").alias(before))
    offsets = offsets.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    ranked = numbered.withColumn(rank, F.row_number().over(Window.partitionBy(length, part).orderBy(row)) - 1)
    placed = ranked.join(offsets, [length, part]).withColumn(
        slot, _slot(plan)(F.col(length).cast("long"), F.col(rank) + F.col(before))
    )
    return placed.select(
        *[F.col(f"`{c}`") for c in items.columns],
        F.col(slot)["sequence_id"].alias("sequence_id"),
        F.col(slot)["offset"].alias("offset"),
    )


def _slot(plan: Plan):
    """A function that finds the planned place of (length, rank)."""
    order = np.lexsort((plan.first_rank, plan.length))
    length, first_rank, first, sequences, offset = (
        np.array(column, np.int64)[order]
        for column in (plan.length, plan.first_rank, plan.first_sequence, plan.sequences, plan.offset)
    )
    keys = (length << 44) + first_rank

    @F.arrow_udf("sequence_id long, offset long")
    def slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        n, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        run = np.searchsorted(keys, (n << 44) + rank, side="right") - 1
        layer, place = np.divmod(rank - first_rank[run], sequences[run])
        return pa.StructArray.from_arrays(
            [pa.array(first[run] + place), pa.array(offset[run] + layer * n)], ["sequence_id", "offset"]
        )

    return slot


def encode_words(text: Column | str, tokenizer_path: str) -> Column:
    """Token ids by a tokenizer that drops white space: little-endian unsigned 32-bit integers.

    A null or empty text has no ids.
    """
    spec = read_spec(tokenizer_path)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(spec, words_only=True)
        return pa.concat_arrays([encoder.words.encode(part) for part in text_slices(texts, BATCH_BYTES)] or [pa.array([], pa.binary())])

    return encode(text)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """One row for each piece of each document: ``keep`` columns, piece, start, length, ids.

    A document is its tokens and ``end_id``; an empty or null text is the end alone. Only
    documents over ``capacity`` tokens are cut.
    """
    end = bytearray(int(end_id).to_bytes(4, "little"))
    encoded = docs.select(
        *[F.col(c) for c in keep], F.concat(encode_words(F.col(text), tokenizer_path), F.lit(end)).alias("_ids")
    )
    last = ((F.length("_ids") / 4 - 1) / capacity).cast("int")
    pieces = encoded.select(*keep, "_ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    start = F.col("piece").cast("long") * capacity
    ids = F.expr(f"substring(_ids, piece * {4 * capacity} + 1, {4 * capacity})")
    return pieces.select(
        *keep, "piece", start.alias("start"), (F.length(ids) / 4).cast("long").alias("length"), ids.alias("ids")
    )
