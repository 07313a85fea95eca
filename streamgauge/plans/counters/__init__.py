"""Ingestion, rollup and alerting jobs for host counters."""
