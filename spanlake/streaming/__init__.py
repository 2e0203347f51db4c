"""Structured Streaming jobs: ingestion, live tables and alerts."""
