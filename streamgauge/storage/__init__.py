"""Shared-storage helpers: small files, work folders and Parquet tables with atomic updates."""
