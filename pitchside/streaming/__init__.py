"""Structured Streaming jobs that keep league and mood tables current as finished
matches arrive."""
