"""Structured Streaming jobs: sliding-window statistics, de-duplicating ingest, idempotent sinks."""
