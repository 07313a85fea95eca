"""Reports, telemetry and models over the progress records of streaming queries."""
