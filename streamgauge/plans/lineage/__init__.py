"""Lineage and dependencies between datasets and queries."""
