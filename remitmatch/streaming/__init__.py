"""Structured Streaming jobs over payments arriving as files in ``seq`` order."""
