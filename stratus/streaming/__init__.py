"""Structured Streaming jobs: incremental ingest, the newest forecast kept
up to date, and running counts over the fetch log and the store."""
