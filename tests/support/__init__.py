"""Shared test helpers: row builders, pure-Python reference implementations and assertions."""
