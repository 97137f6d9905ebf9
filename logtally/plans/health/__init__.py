"""Health reports and alerts per service."""
