"""Data lake ingestion, queries and table maintenance."""
