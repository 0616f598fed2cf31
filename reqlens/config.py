"""Defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

# The moment reports treat as "now" unless a caller passes another one.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)

# A request slower than this many milliseconds breaches the SLA.
SLA_MS = 500

# HTTP statuses a loaded request may carry.
VALID_STATUSES = (200, 404, 500)

# Positional header of a raw log CSV file.
CSV_HEADER = ("ip", "endpoint", "status", "timestamp", "execution_time", "rows_scanned", "joins_count")


def as_timestamp(value: dt.datetime | str | None) -> dt.datetime:
    """Accept a datetime or ISO text for ``as_of``; ``None`` means the default."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value
