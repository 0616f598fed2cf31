"""Exact decimal arithmetic for report measures.

Every rate and mean in the reports is a ratio of integer sums. Floating-point division
misrounds values that sit on a half (23 of 160 is 14.375 %, which must print as 14.38), so
ratios are rounded once, in integers: ``round_half_up(num / den, s)`` is
``(2 * num * 10^s + den) div (2 * den)``, scaled back by ``10^s``. Intermediates are
``decimal(38,0)`` so sums over very large tables cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _wide(c: Column | int) -> Column:
    return (c if isinstance(c, Column) else F.lit(c)).cast(_WIDE)


def round_ratio(num: Column, den: Column, scale: int, *, times: int = 1) -> Column:
    """``times * num / den`` rounded half away from zero to ``scale`` places, as a double.

    Null when ``den`` is 0 or null. ``num`` may be negative.
    """
    n = _wide(num) * F.lit(times)
    d = _wide(F.nullif(den, F.lit(0)))
    unit = F.lit(10**scale).cast(_WIDE)
    q = F.call_function("div", F.lit(2) * F.abs(n) * unit + d, F.lit(2) * d)
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed.cast("double") / F.lit(float(10**scale))).cast("double")


def round_decimal(value: Column, scale: int) -> Column:
    """Round a decimal column half up to ``scale`` places, as a double."""
    return F.round(value, scale).cast("double")


def pct(count: Column, n: Column) -> Column:
    """Percentage ``100 * count / n``, two places."""
    return round_ratio(count, n, 2, times=100)


def seconds_from_ms(total_ms: Column, n: Column) -> Column:
    """Mean seconds ``total_ms / (1000 * n)``, three places."""
    return round_ratio(total_ms, _wide(n) * F.lit(1000), 3)


def ms_to_seconds(ms: Column) -> Column:
    """Milliseconds as seconds, exact to three places, as a double."""
    return round_ratio(ms, F.lit(1000), 3)
