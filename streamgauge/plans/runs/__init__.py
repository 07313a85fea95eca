"""Lifecycle, restarts and failures of streaming query runs."""
