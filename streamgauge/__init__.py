"""Monitored JSON ingest and streaming telemetry on Apache Spark."""

__version__ = "0.1.0"
