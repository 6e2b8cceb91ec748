"""Pre-load and post-load data quality checks for files, messages, dimensions and facts."""
