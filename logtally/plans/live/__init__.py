"""Streaming jobs, other than the monitor, that consume the topic."""
