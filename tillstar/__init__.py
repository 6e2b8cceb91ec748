"""Transform flat point-of-sale records into a star schema with Spark, in batch or streaming mode."""

__version__ = "0.1.0"
