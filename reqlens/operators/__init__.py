"""DataFrame-to-DataFrame operators: reports, feeds, diagnostics, validation, percentiles, alerts,
data-quality checks, tuning advice, ingestion views and incident windows."""
