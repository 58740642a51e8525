"""Structured Streaming jobs: ingestion of the raw feed and incremental maintenance."""
