"""Encoding, decoding, counting and packing against the tokenizers library itself."""

from __future__ import annotations

import bisect
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reqlens.llm.bpe import ChunkEncoder, chunks, decode_ids, encode_text
from reqlens.llm.encoding import PieceEncoder, read_spec, tokenizer_file
from reqlens.llm.packing import pack, plan_slots, token_pieces
from reqlens.llm.token_counts import token_count

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
# made-up texts with what tokenizers treat differently
TEXTS = [
    "", " ", "a", "Hello  world", "tabs\t and \n\n lines \r\n end ", "it's 'sound' we'll", "x" * 9000, "   \n  ",
    "<|endoftext|> inside<|endoftext|>", "café café ßİ ΣΣ", "　wide space nb", "a\x1cb !\x1c c\x85d",
    "日本語の文。 \U0001f600\U0001f468‍\U0001f469", "1234 56,7%%% ###", "word " * 5000, "Éé. x.,; a's. It's!! <|ENDOFTEXT|>. ı. 5. ª. ΑΣ. a\u0301. \u0301.",
]


def longer_texts() -> list[str]:
    draw = random.Random(3)
    parts = ["the", "ing", "été", " ", "  ", "\n", ". ", "!", "42", "'s", "\t", "Straße", " "]
    shared = "".join(draw.choice(parts) for _ in range(3000))
    return [shared[draw.randrange(900) :] + "".join(draw.choice(parts) for _ in range(draw.randrange(4000))) for _ in range(12)]


@pytest.fixture(scope="module")
def libraries():
    return {name: Tokenizer.from_file(tokenizer_file(name)) for name in (BYTES, WORDS)}


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_pieces_encode_like_whole_texts(libraries, name):
    texts = TEXTS + longer_texts()
    encoder = PieceEncoder(read_spec(tokenizer_file(name)), words_only=name == WORDS)
    expected = [e.ids for e in libraries[name].encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_words_of_letters_are_encoded_together(libraries, monkeypatch):
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices("aeiourstn\xe9\xf1", k=8)) + draw.choice(["", ",", "%%"]) for _ in range(300)) for _ in range(4)]
    # letters that the tokenizer takes apart join the marks behind them
    texts += ["\u0130. \ufb2a, \u0958! \u0130stanbul.", "\u0436\u0443\u043a, \u0416\u0423\u041a. \u6587. \u0130", None]
    encoder = PieceEncoder(read_spec(tokenizer_file(WORDS)), words_only=True).words
    alone, single = [], encoder.single
    monkeypatch.setattr(encoder, "single", lambda words: alone.extend(words) or single(words))
    expected = [e.ids for e in libraries[WORDS].encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts)).to_pylist()] == expected
    assert len(alone) < 20


def test_chunks_join_exactly_and_are_shared(libraries):
    texts = TEXTS + longer_texts()
    assert all("".join(chunks(t)) == t for t in texts)
    one, other = texts[-1], "A new start. " + texts[-1]
    assert set(chunks(one)[1:]) <= set(chunks(other))
    encoder = ChunkEncoder(PieceEncoder(read_spec(tokenizer_file(BYTES))))
    expected = [e.ids for e in libraries[BYTES].encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time from remembered chunks
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_columns_round_trip(spark, libraries):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(99, None), (0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = tokenizer_file(BYTES)
    found = docs.select("text", encode_text("text", path).alias("ids"), token_count("text", path).alias("n"))
    found = found.select("*", decode_ids("ids", path).alias("decoded")).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.decoded == (row.text or "") == libraries[BYTES].decode(ids, skip_special_tokens=False)
        assert row.n == len(ids)


def sequences_of_best_fit(counts: dict[int, int], capacity: int) -> int:
    """Best fit item by item, longest first."""
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            place = bisect.bisect_left(rooms, length)
            bisect.insort(rooms, (rooms.pop(place) if place < len(rooms) else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(8))
def test_plan_equals_best_fit_item_by_item(seed):
    draw = random.Random(seed)
    counts = {n: draw.randrange(1, 40) for n in draw.sample(range(1, 101), 60)}
    assert plan_slots(counts, 100).total == sequences_of_best_fit(counts, 100)


def test_plan_is_gapless_and_complete():
    draw = random.Random(5)
    counts = {n: draw.randrange(1, 40) for n in draw.sample(range(1, 101), 60)}
    plan = plan_slots(counts, 100)
    used: dict[int, list[tuple[int, int]]] = {}
    for length, _, first, sequences, offset, following in zip(
        plan.length, plan.first_rank, plan.first_sequence, plan.sequences, plan.offset, [*plan.first_rank[1:], None]
    ):
        last = following if following else counts[length]
        ranks = (last if last > 0 else counts[length]) - _
        for rank in range(ranks):
            layer, place = divmod(rank, sequences)
            used.setdefault(first + place, []).append((offset + layer * length, length))
    assert sorted(used) == list(range(plan.total))
    for items in used.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= 100
    total = sum(n * c for n, c in counts.items())
    assert sum(n for items in used.values() for _, n in items) == total


def test_packed_documents(spark, libraries):
    texts = ["one two three"] * 30 + ["word " * 50, "", None, "many words " * 70]
    docs = spark.createDataFrame([(i % 20, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    packed = pack(token_pieces(docs, tokenizer_file(WORDS), 64), 64).collect()
    places: dict[int, list] = {}
    for row in packed:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
        assert len(row.ids) == 4 * row.length and zlib.crc32(row.ids) >= 0
    for items in places.values():
        assert [o for o, _ in sorted(items)] == np.cumsum([0, *[n for _, n in sorted(items)]])[:-1].tolist()
        assert sum(n for _, n in items) <= 64
    expected = sorted(len(libraries[WORDS].encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    assert sum(expected) == sum(r.length for r in packed)
    empty = docs.limit(0)
    assert pack(token_pieces(empty, tokenizer_file(WORDS), 64), 64).count() == 0


def test_tokenizers_are_named_by_the_environment():
    assert os.path.dirname(tokenizer_file(BYTES)) == os.environ["TOKENIZER_DIR"].rstrip("/")
