"""Sales data sources: Parquet tables, a CSV landing directory and message topics."""
