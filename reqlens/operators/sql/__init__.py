"""DuckDB SQL that states what each report returns.

Each ``<report>.sql`` file computes one report over tables registered under their own
names (``system_logs``, ``rejected_logs``, ``etl_metrics``), written independently of the
Spark code and used by the tests as its oracle. Time-windowed reports use the default
``as_of`` of 2026-01-01 00:00:00.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    """Every report that has expected SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
