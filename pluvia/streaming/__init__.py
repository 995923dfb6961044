"""Structured Streaming jobs: upload ingest, export ingest and the daily roll-up."""
