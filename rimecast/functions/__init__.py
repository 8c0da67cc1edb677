"""Column expressions for time zones, text parsing, labels, metrics, sampling and prediction formatting."""
