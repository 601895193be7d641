"""Column expressions: JSON decoding of records and the alert texts."""
