"""Structured Streaming versions of the log and ingest jobs."""
