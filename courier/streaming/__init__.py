"""Structured Streaming jobs over arriving mail records."""
