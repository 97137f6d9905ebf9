"""Counts, totals and search over the stored logs."""
