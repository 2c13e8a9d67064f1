"""Incremental ingest of delivery lines with Structured Streaming."""
