"""Structured Streaming jobs: dump ingest, payment de-duplication, live revenue, incremental loads."""
