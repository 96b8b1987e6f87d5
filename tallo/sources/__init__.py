"""Readers and writers: Parquet exports and SQL insert scripts."""
