"""Byte-level BPE by a rank file, with pieces found by a scan instead of a regular expression.

The split rule of these vocabularies cuts a text into contractions (``'s 't 're 've 'm 'll
'd``), runs of letters, of numbers and of other marks, each with one space before it, and
runs of white space, which leave their last character to what follows. Whether a character
starts a piece depends on a state of seven values. Each character is a function from state
to state; such functions combine associatively, so that numpy finds the states of all
characters of a batch of texts at once.

Every new piece is encoded by merging its bytes pair by pair, lowest rank first, for which the
tokenizer library serves; a process remembers the pieces it has met. Tokens keep the offsets of their bytes, which is where decoding
puts them.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from reqlens.llm.common import kept_in_process, text_batches

KNOWN_BYTES = 64 << 20  # size of the pieces that one process remembers
PIECE_COST = 150  # bytes that a remembered piece takes besides its characters and tokens

# classes of characters; the last is the mark that stands between two texts
LETTER, NUMBER, OTHER, BLANK = range(4)
END = 0x110000

# what a character does: the four classes, the apostrophe of a contraction with one or two
# letters, and a space that joins the next piece
SHORT, LONG, JOINING = range(4, 7)

# what the next character meets: a run it may continue, a space that joins it, the end of a
# piece, or the last one or two letters of a contraction
LETTERS, NUMBERS, OTHERS, JOINED, FRESH, ONE_MORE, TWO_MORE = range(7)

_RUNS = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: ONE_MORE, LONG: TWO_MORE,
         JOINING: JOINED, BLANK: FRESH}


def _step(action: int, state: int) -> int:
    """The state behind a character that does ``action`` and meets ``state``."""
    if action == LETTER and state in (ONE_MORE, TWO_MORE):
        return FRESH if state == ONE_MORE else ONE_MORE
    if action in (SHORT, LONG) and state in (OTHERS, JOINED):
        return OTHERS
    return _RUNS[action]


def _continues(action: int, state: int) -> bool:
    """Whether a character that is no white space belongs to the piece before it."""
    if state in (JOINED, ONE_MORE, TWO_MORE):
        return True
    return _RUNS[action] == state or (state == OTHERS and action in (SHORT, LONG))


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that characters can form together, and the table of their products.

    The first seven are those of single characters, in the order of the actions.
    """
    found = [tuple(_step(a, s) for s in range(7)) for a in range(7)]
    number = {f: i for i, f in reversed(list(enumerate(found)))}
    for f in found:  # grows while it is read
        for g in found[:7]:
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(found)
                found.append(both)
    table = [[number[tuple(g[s] for s in f)] for g in found] for f in found]
    return np.array(found, np.uint8), np.array(table, np.uint8)


def running_products(functions: np.ndarray, table: np.ndarray, width: int = 64) -> np.ndarray:
    """For each position, the product of all functions up to it."""
    if len(functions) <= width:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = table[out[i - 1], out[i]]
        return out
    rows = -(-len(functions) // width)
    padded = np.zeros(rows * width, np.uint8)
    padded[: len(functions)] = functions
    steps = np.ascontiguousarray(padded.reshape(rows, width).T)  # all blocks advance together
    for i in range(1, width):
        steps[i] = table[steps[i - 1], steps[i]]
    before = running_products(steps[-1], table, width)[:-1]
    steps[:, 1:] = table[before, steps[:, 1:]]
    return steps.T.reshape(-1)[: len(functions)]


def character_classes() -> tuple[np.ndarray, np.ndarray]:
    """First code points and classes of the runs of equally classed characters.

    The tokenizer library's own Unicode tables decide; Python's may be of another version.
    """
    one_byte = {bytes([i]): i for i in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, END)]))
    classes = np.full(END + 1, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=one_byte, special_tokens={})
        matches = bytes(matcher.encode_ordinary(every)).decode()
        classes[np.frombuffer(matches.encode("utf-32-le"), np.uint32)] = kind
    classes[END] = BLANK
    firsts = np.concatenate([[0], np.flatnonzero(np.diff(classes)) + 1])
    return firsts, classes[firsts]


def _actions(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """What each character does, from its class and the next two characters."""
    kinds = classes[codes]
    actions = kinds.copy()
    actions[:-1][(codes[:-1] == ord(" ")) & (kinds[1:] != BLANK)] = JOINING
    following = np.append(codes[1:], END)
    second = np.append(codes[2:], [END, END])[: len(codes)]
    mark = codes == ord("'")
    actions[mark & np.isin(following, [ord(c) for c in "stmd"])] = SHORT
    for first, last in ("re", "ve", "ll"):
        actions[mark & (following == ord(first)) & (second == ord(last))] = LONG
    return actions


def piece_starts(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Positions at which pieces start, in the code points of texts that each end with ``END``."""
    functions, table = _functions()
    actions = _actions(codes, classes)
    states = np.full(len(codes), FRESH, np.uint8)
    states[1:] = functions[running_products(actions, table)[:-1], FRESH]
    continues = np.array([[_continues(a, s) for s in range(7)] for a in range(7)])
    starts = ~continues[actions, states]
    # within white space only a last character that something follows starts a piece
    blank = classes[codes] == BLANK
    inside = blank.copy()
    inside[1:] &= blank[:-1]
    inside[:1] = False
    followed = np.append(~blank[1:], False)
    starts[blank] = True
    starts[inside & ~followed] = False
    ends = np.flatnonzero(codes == END)
    starts[ends] = True
    starts[ends[:-1] + 1] = True
    return np.flatnonzero(starts)


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: on each line a token in base64 and its rank, which is its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class RankEncoder:
    """Encodes texts by a rank file and decodes them from their tokens."""

    def __init__(self, ranks: dict[bytes, int], runs: tuple[np.ndarray, np.ndarray]):
        # merges whatever it is given as one piece
        self.merger = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        firsts, kinds = runs
        self.classes = np.repeat(kinds, np.diff([*firsts, END + 1]))
        self.known: dict[str, bytes] = {}
        self.size = 0
        # the bytes of all tokens in a row, and where each one starts
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.places = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text; a null text is an empty one."""
        joined = "\0".join([t or "" for t in texts]) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
        stops = np.cumsum([len(t or "") + 1 for t in texts]) - 1
        codes[stops] = END
        starts = piece_starts(codes, self.classes)
        places = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(places, places[1:])]
        for piece in set(pieces).difference(self.known):
            ids = array("i", self.merger.encode_ordinary(piece)).tobytes()
            self.known[piece] = ids
            self.size += PIECE_COST + len(piece) + len(ids)
        out, first = [], 0
        for last in np.searchsorted(starts, stops).tolist():
            out.append(np.frombuffer(b"".join([self.known[p] for p in pieces[first:last]]), np.int32))
            first = last + 1  # the mark behind a text is a piece of its own
        if self.size > KNOWN_BYTES:
            self.known, self.size = {}, 0  # common pieces are soon back
        return out

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """For each token, the number of bytes of the text up to its end."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of all tokens, each put where its offsets say."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        shift = np.repeat(self.places[ids] - (ends - lengths), lengths)
        return self.letters[shift + np.arange(ends[-1])].tobytes()


def _new_rank_encoder(ranks: bytes, firsts: bytes, kinds: bytes) -> RankEncoder:
    return RankEncoder(parse_ranks(ranks), (np.frombuffer(firsts, np.int64), np.frombuffer(kinds, np.uint8)))


def rank_encoder(ranks: bytes, firsts: bytes, kinds: bytes) -> RankEncoder:
    """One encoder per process and rank file, so that tasks share the pieces it has met."""
    return kept_in_process(_new_rank_encoder, ranks, firsts, kinds)


def _shipped(path: str) -> tuple[bytes, bytes, bytes]:
    """What an executor needs to build the encoder of a rank file."""
    with open(path, "rb") as file:
        ranks = file.read()
    firsts, kinds = character_classes()
    return ranks, firsts.astype(np.int64).tobytes(), kinds.tobytes()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of 32-bit integers as one Arrow column of lists."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))


def encode_bytes(text: Column | str, ranks_path: str) -> Column:
    """The tokens of a text column: ``ids``, and ``ends``, the byte of the text behind each token.

    Equals the ``tiktoken`` library's ``encode_ordinary`` with the vocabulary's split
    pattern: special tokens are ordinary text. A null or empty text has no tokens.
    """
    shipped = _shipped(ranks_path)

    @F.arrow_udf("ids array<int>, ends array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = rank_encoder(*shipped)
        for texts in columns:
            ids = [i for batch in text_batches(texts) for i in encoder.encode(batch)]
            ends = [encoder.ends(i).astype(np.int32) for i in ids]
            yield pa.StructArray.from_arrays([_lists(ids), _lists(ends)], ["ids", "ends"])

    return encode(text)


def encode_and_decode(text: Column | str, ranks_path: str) -> Column:
    """The token ``ids`` of a text column and the bytes ``decoded`` from them.

    Both come from one function, so that a task keeps one encoder only. Null or empty texts
    have no ids and no bytes.
    """
    shipped = _shipped(ranks_path)

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = rank_encoder(*shipped)
        for texts in columns:
            for batch in text_batches(texts):
                ids = encoder.encode(batch)
                decoded = [encoder.decode(i, encoder.ends(i)) for i in ids]
                yield pa.StructArray.from_arrays([_lists(ids), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return round_trip(text)


def decode_bytes(tokens: Column | str, ranks_path: str) -> Column:
    """The bytes of tokens in the form of ``encode_bytes``, as binary; null tokens have none."""
    shipped = _shipped(ranks_path)

    @F.arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = rank_encoder(*shipped)
        for column in columns:
            rows = zip(column.field("ids"), column.field("ends"))
            yield pa.array([
                encoder.decode(np.array(i.as_py() or [], np.int64), np.array(e.as_py() or [], np.int64))
                for i, e in rows], pa.binary())

    return decode(tokens)
