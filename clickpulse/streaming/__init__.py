"""Structured Streaming jobs over the behaviour topic."""
