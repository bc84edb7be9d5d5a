"""Column expressions: exact money arithmetic, dates, text parsing and anomaly scoring."""
