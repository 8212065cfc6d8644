"""Structured Streaming forms of the ingest, popularity and ranking jobs."""
