"""Incremental ingest and series refresh with Structured Streaming."""
