"""Routing, reports, alerts and models over application logs."""
