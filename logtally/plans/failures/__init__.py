"""Incident and cascading failure analysis."""
