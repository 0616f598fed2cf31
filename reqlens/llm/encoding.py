"""Exact encoding of texts by a tokenizer file, piece by piece.

A token never spans the step from a character that is no white space to one that is, and
what stands before such a step does not change the tokens behind it. So a text may be cut
there, and equal pieces ("the", " the") need to be encoded only once.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reqlens.llm.common import kept_in_process

# the characters with the Unicode property White_Space
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORDS = re.compile(f"[^{SPACE}]+")
# str.split() takes these for white space, the Unicode property does not
SPLIT_ONLY = "\x1c\x1d\x1e\x1f"

# marks that end a word and are tokens of their own behind a letter
MARKS = ".,;:!?#$%&*"

MAX_PIECES = 500_000  # pieces that one process remembers
MAX_PIECE_CHARS = 64  # longer pieces are rare and not remembered
JOINED_WORDS = 50  # words of letters that are encoded in one go

# lower-case letters of Western Europe, which no normalizer changes
PLAIN_WORD = "^[a-z\xdf-\xf6\xf8-\xff]+$"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_spec(path: str) -> str:
    """The tokenizer file's text, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class PieceEncoder:
    """Gives the ids of texts as little-endian unsigned 32-bit integers.

    ``words_only`` is for tokenizers that drop white space: pieces are then words.
    """

    def __init__(self, spec: str, words_only: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordEncoder(self.tokenizer) if words_only else None
        self.known: dict[str, bytes] = {}
        samples = ["word", " the", "The"]
        expected = [e.ids for e in self.tokenizer.encode_batch(samples, add_special_tokens=False)]
        self.has_plain_words = [self.plain_ids(w) for w in samples] == expected

    def plain_ids(self, piece: str) -> list[int] | None:
        """Ids of a piece of ASCII letters, which only the merges change; None for other pieces."""
        word = piece[1:] if piece[:1] == " " else piece
        if not (word.isascii() and word.isalpha()):
            return None
        # byte-level vocabularies write a space as this letter
        return [t.id for t in self.tokenizer.model.tokenize(word if word is piece else "\u0120" + word)]

    def pieces(self, text: str) -> list[str]:
        return PIECES.findall(text)

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Encode the pieces not known yet; returns the ids of all of them."""
        if len(self.known) > MAX_PIECES:  # what these texts use is likely to come again
            self.known = {p: self.known[p] for p in pieces if p in self.known}
        found, parts, wanted = self.known, {}, set()
        for piece in pieces:
            if piece not in found:
                word = piece.rstrip(MARKS)
                if len(word) < len(piece) and word[-1:].isalpha():
                    parts[piece] = word, piece[len(word) :]
                    wanted.update(parts[piece])
                else:
                    wanted.add(piece)
        new = []
        for piece in wanted:
            if piece not in found:
                ids = self.plain_ids(piece) if self.has_plain_words else None
                if ids is None:
                    new.append(piece)
                else:
                    found[piece] = np.array(ids, "<u4").tobytes()
        for start in range(0, len(new), 1000):
            batch = new[start : start + 1000]
            for piece, encoding in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                found[piece] = np.array(encoding.ids, "<u4").tobytes()
        for piece, (word, marks) in parts.items():
            found[piece] = found[word] + found[marks]
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text is an empty one."""
        if self.words:
            return self.words.encode(pa.array(texts, pa.string())).to_pylist()
        split = [self.pieces(t) if t else [] for t in texts]
        distinct: set[str] = set()
        for pieces in split:
            distinct.update(pieces)
        ids = self.learn(distinct)
        encoded = [b"".join([ids[p] for p in pieces]) for pieces in split]
        for piece in distinct:
            if len(piece) > MAX_PIECE_CHARS:
                self.known.pop(piece, None)
        return encoded


class WordEncoder:
    """Encodes texts by a tokenizer that drops white space and marks the tokens that end a word.

    Each distinct word of a batch is encoded once. Words of letters only are joined to short
    texts for that, since their last tokens show which ids belong to which word.
    """

    def __init__(self, tokenizer):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = tokenizer
        self.merger = Tokenizer(tokenizer.model)  # without the normalizer, which takes longest
        self.merger.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        samples = ["word", "the", "d\xe9j\xe0"]
        if self.joined(self.merger, samples) != self.single(samples):
            self.merger = tokenizer

    def single(self, words: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encodings]

    def joined(self, tokenizer, words: list[str]) -> list[bytes]:
        """The ids of each of these words of letters, encoded as one text if their ends can be told."""
        [encoding] = tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        stops = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(stops) != len(words) or stops[-1] != 4 * len(ids):
            return self.single(words)
        data = ids.tobytes()
        return [data[start:stop] for start, stop in zip([0, *stops], stops)]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False)
        letters = pc.match_substring_regex(words, r"^\pL+$").to_numpy(zero_copy_only=False)
        found, places = [], []
        for kind, encode in (
            (plain, lambda part: self.joined(self.merger, part)),
            (letters & ~plain, lambda part: self.joined(self.tokenizer, part)),
            (~letters, self.single),
        ):
            places.append(np.flatnonzero(kind))
            chosen = words.take(pa.array(places[-1])).to_pylist()
            for start in range(0, len(chosen), JOINED_WORDS):
                found += encode(chosen[start : start + JOINED_WORDS])
        return pa.array(found, pa.binary()).take(pa.array(np.argsort(np.concatenate(places))))

    def split(self, texts: pa.Array) -> pa.ListArray:
        """The words of each text, with A to Z in lower case where no special token can be meant."""
        odd = pc.fill_null(pc.match_substring_regex(texts, f"[{SPLIT_ONLY}]|<\\|"), False)
        words = pc.utf8_split_whitespace(pc.ascii_lower(pc.if_else(odd, "", pc.fill_null(texts, ""))))
        rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if not len(rows):
            return words
        others = [WORDS.findall(t) for t in texts.take(pa.array(rows)).to_pylist()]
        order = np.arange(len(texts))
        order[rows] = len(texts) + np.arange(len(rows))
        return pa.concat_arrays([words, pa.array(others, words.type)]).take(pa.array(order))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; a null text is an empty one."""
        words = self.split(texts)
        pieces = words.flatten().dictionary_encode()
        distinct = pieces.dictionary
        # behind a lower-case letter marks are tokens of their own
        marked = pc.match_substring_regex(distinct, f"\\p{{Ll}}[{MARKS}]+$")
        stems = pc.if_else(marked, pc.utf8_rtrim(distinct, MARKS), distinct)
        marks = pc.if_else(marked, pc.replace_substring_regex(distinct, r"^.*\p{Ll}", ""), "")
        parts = pa.concat_arrays([stems, marks]).dictionary_encode()
        ids = self.encode_words(parts.dictionary).take(parts.indices)
        ids = pc.binary_join_element_wise(ids[: len(distinct)], ids[len(distinct) :], b"")
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(pieces.indices)), b"")


def piece_encoder(spec: str, words_only: bool = False) -> PieceEncoder:
    """One encoder per process and tokenizer, so that tasks share what it has learned."""
    return kept_in_process(PieceEncoder, spec, words_only)
