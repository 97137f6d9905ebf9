"""Tests for the logtally library."""
