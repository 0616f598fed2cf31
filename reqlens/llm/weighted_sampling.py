"""Document fingerprints by consistent weighted sampling, in Spark's own functions.

Each sample draws one word of a text with a probability proportional to its count, and does
so consistently: two texts draw the same word with a probability equal to the generalised
Jaccard similarity of their word counts, the sum of the lesser counts over that of the
greater ones. So the share of equal samples estimates that similarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
QUANTILES = 256  # of the gamma distribution, which samples draw from
WIDTH = 4  # hexadecimal digits of a sample in the fingerprint
SPACES = "[ \\t-\\r]+"


def gamma_quantiles(count: int) -> list[float]:
    """Values that cut the Gamma(2, 1) distribution into ``count`` equal parts, at their middles."""
    values = []
    low = 0.0
    for i in range(count):
        share, high = (i + 0.5) / count, 64.0
        for _ in range(60):  # bisection of 1 - (1 + x) exp(-x)
            middle = (low + high) / 2
            low, high = (middle, high) if 1 - (1 + middle) * math.exp(-middle) < share else (low, middle)
        values.append(low)
    return values


def _table(values: list[float]) -> Column:
    """The values as one constant, which Spark evaluates before it runs."""
    return F.split(F.lit(",".join(f"{v:.9g}" for v in values)), ",").cast("array<double>")


def fingerprint_terms(terms: DataFrame, keys: list[str], term: str, weight: str) -> DataFrame:
    """Fingerprints of weighted terms: ``keys`` and ``fingerprint``, a string of samples.

    ``term`` is a long hash, ``weight`` above 0, and a term occurs once per key.
    """
    values = gamma_quantiles(QUANTILES)
    terms = terms.withColumn("_steps", _table(values)).withColumn("_gammas", _table([math.log(v) for v in values]))
    samples = []
    for k in range(SAMPLES):
        bits = F.xxhash64(F.col(term), F.lit(k))
        step = F.get("_steps", bits.bitwiseAND(F.lit(QUANTILES - 1)).cast("int"))
        gamma = F.get("_gammas", F.shiftrightunsigned(bits, 8).bitwiseAND(F.lit(QUANTILES - 1)).cast("int"))
        start = F.shiftrightunsigned(bits, 16) * F.lit(2.0**-48)
        level = F.floor(F.ln(F.col(weight)) / step + start)
        rank = gamma - step * (level - start + 1)
        # the least rank wins; the drawn term and level follow it in the lower half
        drawn = (F.col(term) + level * F.lit(0x9E3779B1)).bitwiseAND(F.lit(0xFFFFFFFF))
        samples.append(F.min(F.shiftleft(((rank + 64) * F.lit(2.0**24)).cast("long"), 32) + drawn).alias(f"s{k}"))
    drawn = terms.groupBy(*keys).agg(*samples)
    digits = [F.lpad(F.hex(F.col(f"s{k}").bitwiseAND(F.lit(16**WIDTH - 1))), WIDTH, "0") for k in range(SAMPLES)]
    return drawn.select(*keys, F.lower(F.concat(*digits)).alias("fingerprint"))


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprints of texts by their word counts: ``keys`` and ``fingerprint``.

    ``keys`` identify a row. Words are what white space separates. Null texts and texts
    without words have no terms and no row in the result; their fingerprint is empty.
    """
    words = texts.select(*keys, F.explode(F.split(F.col(text), SPACES)).alias("_word")).where("_word != ''")
    terms = words.groupBy(*keys, F.xxhash64("_word").alias("_term")).agg(F.count("*").alias("_weight"))
    return fingerprint_terms(terms, keys, "_term", "_weight")


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of equal samples of two fingerprints, 0 to 1; two empty ones are alike."""
    one, other = (F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in (one, other))
    place = lambda text, i: F.substring(text, i * WIDTH + 1, F.lit(WIDTH))
    equal = F.aggregate(
        F.sequence(F.lit(0), F.lit(SAMPLES - 1)), F.lit(0), lambda n, i: n + (place(one, i) == place(other, i)).cast("int")
    )
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(equal / SAMPLES)
