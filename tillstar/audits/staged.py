"""Column profiling for staged rows before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstar.functions.text import cleaned
from tillstar.model import EVENT_FIELDS
from tillstar.operators.labels import pad_with_labels
from tillstar.runtime import repartition_if_small
from tillstar.sources.tables import read_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Return per-field null, blank, filled and padded counts, plus cardinality and max length after cleaning."""
    cells = df.unpivot([], list(EVENT_FIELDS), "field_name", "cell").withColumn(
        "text", cleaned("cell")
    )
    value_counts = cells.groupBy("field_name", "text").agg(
        expr("count_if(cell IS NULL) AS nulls"),
        expr("count(cell) AS cells"),
        expr("count_if(cell != text) AS padded"),
    )
    return (
        pad_with_labels(value_counts, "field_name", EVENT_FIELDS)
        .groupBy("field_name")
        .agg(
            expr("coalesce(sum(nulls), 0) AS null_cells"),
            expr("coalesce(sum(cells) FILTER (WHERE text IS NULL), 0) AS blank_cells"),
            expr(
                "coalesce(sum(cells) FILTER (WHERE text IS NOT NULL), 0) AS filled_cells"
            ),
            expr("coalesce(sum(padded), 0) AS padded_cells"),
            expr("count(text) AS distinct_values"),
            expr("max(length(text)) AS max_length"),
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 50 columns of the staged rows."""
    return profile_columns(
        repartition_if_small(read_table(spark, data_dir, "raw_rows"))
    )
