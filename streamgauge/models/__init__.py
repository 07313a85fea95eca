"""Models trained on telemetry."""
