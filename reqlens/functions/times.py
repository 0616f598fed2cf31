"""Wall-clock times: literals, text and elapsed time without any time zone.

Request times are ``TIMESTAMP_NTZ``. A Python ``datetime`` passed through ``lit`` becomes
a zoned timestamp and would shift by the session time zone, so literals are built from
text, which casts to ``TIMESTAMP_NTZ`` without any zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal holding the wall-clock value of ``value``."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def minute_text(ts: Column) -> Column:
    """The minute of a ``TIMESTAMP_NTZ`` as text, ``yyyy-MM-dd HH:mm:00``.

    ``date_format`` would pass through the session time zone and move hours that the zone
    skips.
    """
    return F.concat(F.substring(ts.cast("string"), 1, 16), F.lit(":00"))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from one ``TIMESTAMP_NTZ`` to another, as a long."""
    passed = end - start
    part = lambda unit: F.extract(F.lit(unit), passed)
    hours = part("DAY").cast("long") * 24 + part("HOUR")
    return (hours * 60 + part("MINUTE")) * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def elapsed_whole(unit_micros: int, start: Column, end: Column) -> Column:
    """Whole units of ``unit_micros`` microseconds from ``start`` to ``end``, towards zero."""
    return F.call_function("div", elapsed_micros(start, end), F.lit(unit_micros).cast("long"))
