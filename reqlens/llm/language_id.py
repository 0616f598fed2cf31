"""Language identification by a bidirectional recurrent network over bytes.

A gated recurrent unit reads a text's bytes forwards, another one backwards. Both states
together label every byte; a document's probabilities are the mean over its bytes. The
network is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.llm.common import text_batches

STEPS = 64  # bytes that the network reads in a row; longer texts are read in such windows
HIDDEN = 8
TRAINING_DOCUMENTS = 3000
SNIPPETS = 2  # of each training document
SNIPPET_CHARS = 200
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; digits of any kind, as in ``5²`` and ``½``, are none."""
    return any(map(str.isalpha, text))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """``inputs`` (2, 256, 3h) holds what each byte adds to the gates of each direction."""

    languages: list[str]
    inputs: np.ndarray
    hidden: np.ndarray  # (2, h, 3h)
    inner: np.ndarray  # (2, h), bias of the candidate's hidden part
    output: np.ndarray  # (2h, languages)
    bias: np.ndarray

    def states(self, codes: np.ndarray, direction: int, trace: list | None = None) -> np.ndarray:
        """States (steps, windows, h) after each byte, reading up or down the first axis."""
        h = self.hidden.shape[1]
        state = np.zeros((codes.shape[1], h), np.float32)
        states = np.empty((*codes.shape, h), np.float32)
        table, weights, inner = self.inputs[direction], self.hidden[direction], self.inner[direction]
        for t in range(len(codes))[:: 1 - 2 * direction]:
            x, u = table[codes[t]], state @ weights
            gates = _sigmoid(x[:, : 2 * h] + u[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            back = u[:, 2 * h :] + inner
            candidate = np.tanh(x[:, 2 * h :] + reset * back)
            if trace is not None:
                trace.append((t, state, update, reset, back, candidate))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities (steps, windows, languages) of every byte."""
        both = np.concatenate([self.states(codes, 0), self.states(codes, 1)], axis=2)
        return _softmax(both @ self.output + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], rounds: int = 240, batch: int = 192) -> Network:
    """Fit by Adam on windows (n, steps) of bytes and the language number of each."""
    random = np.random.default_rng(7)
    h, k = HIDDEN, len(languages)
    net = Network(
        languages,
        random.normal(0, 0.3, (2, 256, 3 * h)).astype(np.float32),
        random.normal(0, 0.3, (2, h, 3 * h)).astype(np.float32),
        np.zeros((2, h), np.float32),
        random.normal(0, 0.3, (2 * h, k)).astype(np.float32),
        np.zeros(k, np.float32),
    )
    names = ["inputs", "hidden", "inner", "output", "bias"]
    mean = {n: np.zeros_like(getattr(net, n)) for n in names}
    square = {n: np.zeros_like(getattr(net, n)) for n in names}
    for step in range(1, rounds + 1):
        drawn = random.integers(0, len(windows), batch)
        gradients = _gradients(net, windows[drawn].T, labels[drawn])
        rate = 0.02 * min(1, 2 * (1 - step / (rounds + 1)))
        for name, g in zip(names, gradients):
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            corrected = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            setattr(net, name, (getattr(net, name) - rate * corrected).astype(np.float32))
    return net


def _gradients(net: Network, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all bytes, in the order of the parameters."""
    h = HIDDEN
    traces: list[list] = [[], []]
    both = np.concatenate([net.states(codes, d, traces[d]) for d in (0, 1)], axis=2)
    error = _softmax(both @ net.output + net.bias)
    error[:, np.arange(len(labels)), labels] -= 1
    error /= codes.size
    d_output = np.einsum("tbh,tbk->hk", both, error)
    d_both = error @ net.output.T
    d_inputs, d_hidden, d_inner = np.zeros_like(net.inputs), np.zeros_like(net.hidden), np.zeros_like(net.inner)
    for d in (0, 1):
        ahead = np.zeros((codes.shape[1], h), np.float32)
        d_gates = np.empty((*codes.shape, 3 * h), np.float32)
        for t, state, update, reset, back, candidate in reversed(traces[d]):
            ahead = ahead + d_both[t][:, d * h : (d + 1) * h]
            d_candidate = ahead * (1 - update) * (1 - candidate**2)
            d_update = ahead * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * back * reset * (1 - reset)
            d_back = d_candidate * reset
            d_gates[t] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            u = np.concatenate([d_update, d_reset, d_back], axis=1)
            d_hidden[d] += state.T @ u
            d_inner[d] += d_back.sum(axis=0)
            ahead = ahead * update + u @ net.hidden[d].T
        np.add.at(d_inputs[d], codes.ravel(), d_gates.reshape(-1, 3 * h))
    return [d_inputs, d_hidden, d_inner, d_output, error.sum(axis=(0, 1))]


def cut_windows(data: bytes) -> np.ndarray:
    """The bytes in rows of ``STEPS``, the last one filled up with spaces."""
    padded = data + b" " * (-len(data) % STEPS)
    return np.frombuffer(padded, np.uint8).reshape(-1, STEPS)


def fit_languages(
    docs: DataFrame, text: str = "text", language: str = "lang", order: str = "doc_id", documents: int = TRAINING_DOCUMENTS
) -> Network | None:
    """Train on at most ``documents`` rows of ``docs``, drawn by the hash of ``order`` and text.

    Each gives snippets from places drawn over its whole text. Rows without text or language
    do not count; without any the result is None.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(order, text).alias("order"))
    labelled = labelled.where("text is not null and language is not null and length(text) > 0")
    # tasks send the driver rows of this share only, about twice those needed
    share = min(1.0, 2 * documents / max(1, labelled.count()))
    places = F.greatest(F.lit(1), F.length("text") - SNIPPET_CHARS + 1)
    snippets = [
        F.substring(F.col("text"), F.pmod(F.xxhash64("text", F.lit(k)), places).cast("int") + 1, F.lit(SNIPPET_CHARS))
        for k in range(SNIPPETS)
    ]
    drawn = (
        labelled.where(F.pmod("order", F.lit(1 << 30)) <= int(share * (1 << 30)))
        .select("language", "order", F.array(*snippets).alias("snippets"))
        .orderBy("order", "language", "snippets")
        .limit(documents)
        .toPandas()
    )
    languages = sorted(set(drawn["language"]))
    if not languages:
        return None
    windows, labels = [], []
    for name, snippets in zip(drawn["language"], drawn["snippets"]):
        for value in snippets:
            rows = cut_windows(value.encode())
            rows = rows[: max(1, len(rows) - 1)]  # the last one is mostly filling
            windows.append(rows)
            labels += [languages.index(name)] * len(rows)
    return train_network(np.concatenate(windows), np.array(labels), languages)


def document_probabilities(net: Network, texts: list[str], windows: int = 2048) -> np.ndarray:
    """Mean probabilities of each text's bytes, over the whole text."""
    data = [t.encode() for t in texts]
    rows = [cut_windows(d) for d in data]
    codes = np.concatenate(rows)
    counts = np.array([len(r) for r in rows])
    used = np.full(len(codes), STEPS)
    used[np.cumsum(counts) - 1] = [(len(d) - 1) % STEPS + 1 for d in data]
    sums = []
    for start in range(0, len(codes), windows):
        labelled = net.label(codes[start : start + windows].T)
        labelled *= (np.arange(STEPS)[:, None] < used[start : start + windows])[:, :, None]
        sums.append(labelled.sum(axis=0, dtype=np.float64))
    totals = np.add.reduceat(np.concatenate(sums), np.cumsum(counts) - counts, axis=0)
    return totals / np.array([len(d) for d in data])[:, None]


def identify_language(text: Column | str, net: Network | None) -> Column:
    """Struct of ``language`` and ``score``, the mean probability of its bytes, 0 to 1.

    A text that is null or has no letter, and any text without a trained network, is
    ``und`` with score 0.
    """

    @F.arrow_udf("language string, score double")
    def identify(columns: pa.Array) -> pa.Array:
        names, scores = [], []
        for batch in text_batches(columns):
            readable = [i for i, t in enumerate(batch) if net and t and has_letter(t)]
            found: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(batch)
            if readable:
                means = document_probabilities(net, [batch[i] for i in readable])
                for i, best, score in zip(readable, means.argmax(axis=1), means.max(axis=1)):
                    found[i] = (net.languages[best], min(1.0, float(score)))
            names += [f[0] for f in found]
            scores += [f[1] for f in found]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return identify(text)
