"""Structured Streaming jobs that keep the index current as uploads arrive."""
