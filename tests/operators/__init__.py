"""Tests for the operators."""
