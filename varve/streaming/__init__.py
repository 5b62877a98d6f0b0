"""Streaming jobs: feed ingestion, CDC-based histories and running counts."""
