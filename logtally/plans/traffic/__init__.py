"""Scenario catalog queries and synthetic event generation."""
