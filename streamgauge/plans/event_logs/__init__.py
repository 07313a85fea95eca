"""Streaming telemetry rebuilt from raw event logs."""
