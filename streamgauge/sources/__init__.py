"""Data sources: telemetry tables, landing folders, replays and rate streams."""
