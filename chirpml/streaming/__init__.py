"""Structured Streaming jobs: feed ingestion, scoring, publishing and running state."""
