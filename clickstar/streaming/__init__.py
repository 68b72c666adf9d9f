"""Structured Streaming jobs: ingest, running conversion, daily counts, scoring."""
