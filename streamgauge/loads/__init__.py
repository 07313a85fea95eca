"""Batch jobs that read, validate and write data: folder loads, quarantines, uploads and merges."""
