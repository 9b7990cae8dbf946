"""Continuous versions of the ingest and summary jobs, on Structured Streaming."""
