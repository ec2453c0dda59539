"""Structured Streaming jobs: incremental ingest, drift monitoring and
report requests."""
