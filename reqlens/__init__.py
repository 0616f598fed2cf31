"""reqlens: request-log analytics on Spark.

Loads raw CSV request logs with validation and quarantine, keeps an audited log store,
and computes traffic, latency, error-rate and SLA reports, dashboard feeds, rule-based
diagnostics, threshold alerts and retention, all as DataFrame jobs.
"""

from reqlens.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
