"""Tests for streamgauge.functions."""
