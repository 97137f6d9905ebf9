"""Parameters shared by several built-in queries."""

# Services shown on the error chart.
CHARTED_SERVICES = ("parcel-router", "ledger-api", "badge-store")

# Broker time at which the topic replay queries stop and restart their job.
RESTART_TIME = "2024-03-05T00:00"
