"""Custom metric uploads and their collection rules."""
