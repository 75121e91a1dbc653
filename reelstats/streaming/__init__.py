"""Structured Streaming forms of the jobs: running statistics, top rows, ingest, dedupe."""
