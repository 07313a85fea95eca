"""Tests for the data loads."""
