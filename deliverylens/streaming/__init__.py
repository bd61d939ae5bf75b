"""Structured Streaming jobs over captured responses."""
