"""Structured Streaming jobs writing through the log store."""
