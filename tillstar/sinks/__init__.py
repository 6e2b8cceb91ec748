"""Sinks that store the star schema in Parquet or a relational database."""
