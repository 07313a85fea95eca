"""Telemetry sinks: the traces, exceptions and custom tables, and the catalog."""
