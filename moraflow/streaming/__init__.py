"""Structured Streaming jobs that keep case state, promises, the queue and daily goals current."""
