"""Service-log analytics on Spark: windowed counts, dashboards, data lake maintenance and alerts."""

__version__ = "0.1.0"
