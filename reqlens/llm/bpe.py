"""Byte-pair encoding and decoding of documents that share passages.

Texts are cut where a rolling hash over the last characters hits a pattern, so a passage
that several documents hold is cut alike in each of them. A chunk met before is not encoded
again. Chunks end anywhere, also within a word; the text around each join is encoded anew,
over as many chunks as it takes until both neighbours keep their own tokens.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reqlens.llm.common import kept_in_process, text_batches
from reqlens.llm.encoding import PieceEncoder, piece_encoder, read_spec

WINDOW = 16  # characters under the rolling hash
MEAN_CHARS = 1024
MIN_CHARS = 128
MAX_CHARS = 8192
KEPT_BYTES = 48 << 20  # size of the chunks that one process remembers

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def rolling_hash(codes: np.ndarray) -> np.ndarray:
    """Polynomial hash, modulo 2**64, of the ``WINDOW`` code points that end at each position."""
    values = codes.astype(np.uint64) + np.uint64(1)
    width, factor = 1, _BASE
    while width < WINDOW:
        longer = values.copy()
        longer[width:] += values[:-width] * np.uint64(factor)
        values, width, factor = longer, 2 * width, factor * factor & _MASK
    return values


def chunks(text: str) -> list[str]:
    """Cut a text at content-defined places; joined, the chunks are the text."""
    if len(text) <= MIN_CHARS:
        return [text] if text else []
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    mixed = rolling_hash(codes) * np.uint64(_BASE)
    hits = np.flatnonzero(mixed < np.uint64(_MASK // MEAN_CHARS)) + 1
    found, start = [], 0
    for hit in [*hits.tolist(), len(text)]:
        while hit - start > MAX_CHARS:
            found.append(text[start : start + MAX_CHARS])
            start += MAX_CHARS
        if hit - start >= MIN_CHARS or hit == len(text):
            found.append(text[start:hit])
            start = hit
    return [c for c in found if c]


class ChunkEncoder:
    """Encodes texts from chunks whose inner tokens it remembers, the latest used first."""

    def __init__(self, encoder: PieceEncoder):
        self.encoder = encoder
        self.known: OrderedDict[str, tuple[str, bytes, str | None]] = OrderedDict()
        self.size = 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [chunks(t) if t else [] for t in texts]
        parts = self._parts({c for text in cut for c in text})
        # a text is now a row of joins to be encoded and of ids that stand
        joins: list[str] = []
        rows: list[list[bytes | int]] = []
        for text in cut:
            row: list[bytes | int] = []
            ahead = ""
            for chunk in text:
                head, inner, tail = parts[chunk]
                ahead += head
                if tail is not None:
                    row += [len(joins), inner]
                    joins.append(ahead)
                    ahead = tail
            if ahead:
                row.append(len(joins))
                joins.append(ahead)
            rows.append(row)
        joined = self.encoder.encode(joins)
        return [b"".join([joined[x] if isinstance(x, int) else x for x in row]) for row in rows]

    def _parts(self, wanted: set[str]) -> dict[str, tuple[str, bytes, str | None]]:
        """Each chunk as its first piece, the ids of its inner pieces, and its last piece.

        A chunk of one piece has no tail: it belongs to the join as a whole.
        """
        parts, inner = {}, {}
        for chunk in wanted:
            if chunk in self.known:
                self.known.move_to_end(chunk)
                parts[chunk] = self.known[chunk]
                continue
            pieces = self.encoder.pieces(chunk)
            if len(pieces) == 1:
                parts[chunk] = (chunk, b"", None)
            else:
                inner[chunk] = (pieces[0], pieces[-1])
        texts = [c[len(a) : len(c) - len(b)] for c, (a, b) in inner.items()]
        for (chunk, (head, tail)), ids in zip(inner.items(), self.encoder.encode(texts)):
            parts[chunk] = self.known[chunk] = (head, ids, tail)
            self.size += 4 * len(chunk) + len(ids)
        while self.size > KEPT_BYTES:
            chunk, (_, ids, _) = self.known.popitem(last=False)
            self.size -= 4 * len(chunk) + len(ids)
        return parts


def _new_chunk_encoder(spec: str) -> ChunkEncoder:
    return ChunkEncoder(PieceEncoder(spec))


def chunk_encoder(spec: str) -> ChunkEncoder:
    return kept_in_process(_new_chunk_encoder, spec)


def encode_text(text: Column | str, tokenizer_path: str) -> Column:
    """Token ids of a text column, as binary: little-endian unsigned 32-bit integers.

    Equals encoding the whole text with the ``tokenizers`` library without added special
    tokens. A null or empty text has no ids.
    """
    spec = read_spec(tokenizer_path)

    @F.arrow_udf("binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = chunk_encoder(spec)
        for texts in columns:
            yield pa.array([ids for batch in text_batches(texts) for ids in encoder.encode(batch)], pa.binary())

    return encode(text)


def decode_ids(ids: Column | str, tokenizer_path: str) -> Column:
    """The text of ids in the form of ``encode_text``, special tokens included; null ids are empty."""
    spec = read_spec(tokenizer_path)

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = piece_encoder(spec).tokenizer
        for column in columns:
            texts = []
            for batch in text_batches(column):
                numbers = [np.frombuffer(b or b"", "<u4").tolist() for b in batch]
                texts += tokenizer.decode_batch(numbers, skip_special_tokens=False)
            yield pa.array(texts, pa.string())

    return decode(ids)


def encode_and_decode(text: Column | str, tokenizer_path: str) -> Column:
    """The token ``ids`` of a text column, as ``encode_text`` gives them, and the text ``decoded`` from them.

    Both come from one function, so that a task keeps one encoder only.
    """
    spec = read_spec(tokenizer_path)

    @F.arrow_udf("ids binary, decoded string")
    def round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = chunk_encoder(spec)
        tokenizer = encoder.encoder.tokenizer
        for texts in columns:
            for batch in text_batches(texts):
                ids = encoder.encode(batch)
                numbers = [np.frombuffer(b, "<u4").tolist() for b in ids]
                decoded = tokenizer.decode_batch(numbers, skip_special_tokens=False)
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                                 ["ids", "decoded"])

    return round_trip(text)
