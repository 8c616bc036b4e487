"""Structured Streaming jobs that update live tables as readings arrive."""
