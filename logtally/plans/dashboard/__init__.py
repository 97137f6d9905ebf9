"""Charts and audits over stored count documents."""
