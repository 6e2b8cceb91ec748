"""SparkSession setup for the CLI. The library itself works with any session and leaves its settings unchanged."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen for 50 columns exceeds that.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One micro-batch of the star schema load generates enough classes to nearly fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tillstar") -> SparkSession.Builder:
    """Return a session builder tuned for wide sale events. The master and resources come from `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
