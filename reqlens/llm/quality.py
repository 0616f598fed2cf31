"""Text quality by fixed rules and a calibrated classifier on hashed n-grams.

A logistic regression on hashed words and character n-grams is trained on labelled rows, its
scores are calibrated on rows it has not seen, and texts are kept or dropped by a fixed
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.llm.common import text_batches, word_hashes

BINS = 1 << 16  # for each of the two kinds of n-grams
GRAM_BYTES = 4
TRAINING_ROWS = 1500
KEEP_PROBABILITY = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Features:
    """What the rules and the classifier see of a text."""

    measures: tuple[int, int, int, int, int]  # words, word_chars, symbols, repeated lines, repeated words
    bins: np.ndarray  # of its words and, behind them, of its character n-grams
    words: int


def text_features(text: str | None) -> Features:
    data = (text or "").encode()
    words = data.split()  # bytes split at ASCII white space only
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    characters = int(counts[:0x80].sum() + counts[0xC0:].sum() - counts[_SPACES].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    hashes = word_hashes(words)
    measures = (len(words), characters, int(counts[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(hashes))
    grams = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    code = grams[: len(grams) - GRAM_BYTES + 1].copy()
    for k in range(1, GRAM_BYTES):
        code = (code << np.uint32(8)) | grams[k : len(grams) - GRAM_BYTES + 1 + k]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return Features(measures, np.concatenate([(hashes >> np.uint64(48)).astype(np.int64), code.astype(np.int64) + BINS]), len(words))


def repeated_words(hashes: np.ndarray) -> int:
    """Words in runs of three that occur at least twice in the text."""
    if len(hashes) < 4:
        return 0
    runs = (hashes[:-2] * _MIX + hashes[1:-1]) * _MIX + hashes[2:]
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    repeated = np.zeros(len(hashes), bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        repeated[starts + k] = True
    return int(repeated.sum())


@dataclass
class QualityModel:
    """Weights for each bin, and the calibration of the summed score."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def score(self, features: Features) -> float:
        """The uncalibrated score: mean weight of words plus mean weight of n-grams."""
        values = self.weights[features.bins]
        words = features.words
        return self.bias + float(values[:words].mean() if words else 0) + float(values[words:].mean() if len(values) > words else 0)

    def probability(self, features: Features) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.score(features) + self.shift, -30, 30))))


def train(texts: list[str | None], good: list[int], epochs: int = 80, rate: float = 4.0) -> QualityModel | None:
    """Fit on four fifths of the rows and calibrate on the rest; None without both classes."""
    y = np.array(good, float)
    if len(set(good)) < 2:
        return None
    held = np.arange(len(y)) % 5 == 4
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held[:] = False
    rows, bins, shares = [], [], []
    for row in np.flatnonzero(~held):
        f = text_features(texts[row])
        for part in (f.bins[: f.words], f.bins[f.words :]):
            if len(part):
                own, counts = np.unique(part, return_counts=True)
                rows.append(np.full(len(own), row, np.int32))
                bins.append(own.astype(np.int32))
                shares.append((counts / len(part)).astype(np.float32))
    row, bin_, share = np.concatenate(rows), np.concatenate(bins), np.concatenate(shares)
    weights, bias, squares = np.zeros(2 * BINS), 0.0, np.full(2 * BINS, 1e-8)
    balance = np.where(y == 1, 0.5 / y[~held].mean(), 0.5 / (1 - y[~held].mean())) * ~held
    for _ in range(epochs):  # gradient descent with a rate for each weight
        scores = np.bincount(row, share * weights[bin_], len(y)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - y) / len(y)
        gradient = np.bincount(bin_, share * error[row], 2 * BINS) + 1e-7 * weights
        squares += gradient**2
        weights -= rate * gradient / np.sqrt(squares)
        bias -= rate * error.sum()
    model = QualityModel(weights, float(bias))
    if held.any():
        scores = np.array([model.score(text_features(texts[i])) for i in np.flatnonzero(held)])
        # targets short of 0 and 1, or a clean separation would make the slope endless
        ones = y[held].sum()
        target = np.where(y[held] == 1, (ones + 1) / (ones + 2), 1 / (held.sum() - ones + 2))
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(model.slope * scores + model.shift, -30, 30))) - target
            model.slope -= 0.1 * float((error * scores).mean() / max(1.0, (scores**2).mean()))
            model.shift -= 0.1 * float(error.mean())
    return model


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS
) -> QualityModel | None:
    """Train on at most ``rows`` labelled documents, drawn by the hash of their id.

    Rows without an id or a label do not count. Without rows of both classes the result is
    None, and every text passes the classifier.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("good")).dropna()
    drawn = known.orderBy(F.xxhash64("id"), "id", "good").limit(rows)
    # the drawn labels are bounded by ``rows``
    found = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id").toPandas()
    found = found.sort_values(["id", "good"], kind="stable")
    return train(found["text"].tolist(), (found["good"] > 0).astype(int).tolist()) if len(found) else None


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def judge_quality(text: Column | str, model: QualityModel | None) -> Column:
    """Measures and verdict of a text column, as a struct.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or over half of them in repeated runs of three),
    ``probability`` (of good quality, by the classifier) and ``kept``. A null text has no
    words and fails.
    """

    @F.arrow_udf(f"{MEASURES}, base_failed boolean, probability double, kept boolean")
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for batch in text_batches(texts):
            for value in batch:
                features = text_features(value)
                words, repeats = features.measures[0], features.measures[4]
                failed = words < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * words
                probability = model.probability(features) if model else 1.0
                rows.append((*features.measures, failed, probability, not failed and probability >= KEEP_PROBABILITY))
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        names = [field.split()[0] for field in MEASURES.split(", ")] + ["base_failed", "probability", "kept"]
        columns = list(zip(*rows)) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return judge(text)
