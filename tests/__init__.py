"""Tests for streamgauge."""
