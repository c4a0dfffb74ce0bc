"""Readers and writers: Parquet tables, text-line parsers with quarantine, text sinks."""
