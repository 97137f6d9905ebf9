"""Column expressions for timestamps, payloads, severity, message text and seeded random values."""
