"""Reports per session and user."""
