"""Batch loads and data quality reports over the landed trip lines."""
