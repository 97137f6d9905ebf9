"""Batch jobs for data lake ingestion, repair and retention, storage inventory, and event publishing."""
