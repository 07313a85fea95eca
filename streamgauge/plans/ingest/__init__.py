"""Streaming ingestion and observed-stream jobs that run on archived input."""
