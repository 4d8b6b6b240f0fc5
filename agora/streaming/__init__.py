"""Structured Streaming jobs over arriving forum rows."""
