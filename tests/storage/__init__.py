"""Tests for tables, work folders and the telemetry store."""
