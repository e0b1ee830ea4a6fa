"""Structured Streaming versions of the log roll-ups."""
