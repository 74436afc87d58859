"""Structured Streaming versions of the evaluation and ingest jobs."""
