"""End-to-end monitor runs, from the topic to the result tables and dashboard."""
