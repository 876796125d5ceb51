"""Structured Streaming jobs over the container log."""
