"""Structured Streaming jobs that keep a stored table up to date. Late data is never dropped."""
