"""Batch jobs that publish sales, load the star schema and maintain its supporting tables."""
