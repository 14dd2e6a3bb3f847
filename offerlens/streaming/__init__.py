"""Structured Streaming jobs over landing offer rows."""
