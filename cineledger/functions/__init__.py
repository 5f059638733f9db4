"""Column expressions: parsing, rounding, date arithmetic and film metrics."""
