"""Data quality audits of the messages and fields sent by producers."""
