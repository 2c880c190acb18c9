"""Structured Streaming jobs over arriving observations."""
