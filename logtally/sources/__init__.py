"""Data sources and sinks: topics, the data lake, result tables and search indices."""
