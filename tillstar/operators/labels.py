"""Padding for reports that need a row for every label, including labels absent from the data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def pad_with_labels(df: DataFrame, column: str, labels: Iterable[str]) -> DataFrame:
    """Append one row per label, null in all other columns, so that grouping by `column` includes every label."""
    values_sql = ", ".join(f"('{label}')" for label in labels)
    return df.unionByName(
        df.sparkSession.sql(f"VALUES {values_sql} AS labels({column})"),
        allowMissingColumns=True,
    )
