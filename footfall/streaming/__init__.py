"""Structured Streaming jobs over shop messages."""
