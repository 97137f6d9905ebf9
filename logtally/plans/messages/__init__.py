"""Log message text analysis."""
