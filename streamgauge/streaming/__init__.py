"""Structured Streaming jobs: ingestion with schema evolution, query monitoring and live tables."""
