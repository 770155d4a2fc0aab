"""Structured Streaming jobs: capture ingest and the periodic collection cycle."""
