"""Structured Streaming jobs that consume the log topic."""
