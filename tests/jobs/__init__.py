"""Tests for the jobs."""
