"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id, when


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap a column to block pushdown of downstream filters without changing its value.

    Spark pushes a filter below a projection by inlining the projected expression, which repeats any
    parsing for every reference. It does not do this for nondeterministic expressions such as the partition ID.
    """
    return when(spark_partition_id() >= 0, column)
