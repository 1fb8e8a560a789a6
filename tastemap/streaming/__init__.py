"""Structured Streaming jobs over arriving reviews, dump files and requests."""
