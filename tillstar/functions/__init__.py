"""Column expressions for cleaning, type casting, dates, JSON and star schema validation."""
