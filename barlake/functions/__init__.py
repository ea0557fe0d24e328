"""Column expressions: rounding, casts, dates, keys and JSON."""
