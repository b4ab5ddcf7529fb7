"""Structured Streaming jobs: store ingest and hourly analytics."""
