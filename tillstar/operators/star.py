"""Transformations from sale events to the fact and dimension rows of the star schema."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillstar.functions.dates import parsed_date
from tillstar.functions.rules import accepts, refusal
from tillstar.model import (
    ARRIVAL_ORDER_FIELDS,
    DIMENSIONS,
    FACT,
    PROVENANCE_FIELDS,
    STAR_TABLES,
    StarTable,
)
from tillstar.operators.latest import latest_per_key

TableReader = Callable[[StarTable], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def _field_select_exprs(table: StarTable) -> list[str]:
    return [f"`{column.field}` AS `{column.name}`" for column in table.columns]


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the given column names that exist in `df`."""
    return [name for name in names if name in df.columns]


def get_accepted_rows(
    events_df: DataFrame, dimension: StarTable, *extra_columns: str
) -> DataFrame:
    """Select the dimension's columns, arrival order and `extra_columns` from events that pass its validation."""
    return events_df.filter(accepts(dimension)).selectExpr(
        *_field_select_exprs(dimension),
        *existing_columns(events_df, ARRIVAL_ORDER_FIELDS),
        *extra_columns,
    )


def build_dimension_rows(events_df: DataFrame, dimension: StarTable) -> DataFrame:
    """Return the latest valid row for each dimension key, with its arrival order columns."""
    return latest_per_key(
        get_accepted_rows(events_df, dimension),
        [dimension.key.name],
        existing_columns(events_df, ARRIVAL_ORDER_FIELDS),
    )


def build_fact_rows(
    events_df: DataFrame, *extra_columns: str, table: StarTable = FACT
) -> DataFrame:
    """Build one fact row per event, with its message identifiers and `extra_columns`. Invalid dates become null."""
    facts_df = events_df.selectExpr(
        *_field_select_exprs(table),
        *existing_columns(events_df, ["generation", "seq"]),
        *extra_columns,
    )
    return facts_df.withColumn("sale_date", parsed_date("sale_date"))


def refused_rows(
    events_df: DataFrame, dimensions: Sequence[StarTable] = DIMENSIONS
) -> DataFrame:
    """Return one row per event and dimension that rejects it, with the rejected values as JSON, in a single scan."""

    def build_rejection(dimension: StarTable) -> Column:
        row_json = expr(
            f"to_json(struct({', '.join(_field_select_exprs(dimension))})) AS row_json"
        )
        rejection = struct(
            lit(dimension.name).alias("table_name"),
            refusal(dimension).alias("reason"),
            row_json,
        )
        return when(~accepts(dimension), rejection)

    rejected_df = events_df.filter(~reduce(and_, map(accepts, dimensions)))
    return rejected_df.select(
        *existing_columns(events_df, PROVENANCE_FIELDS),
        inline(array_compact(array(*map(build_rejection, dimensions)))),
    )


def stacked(
    read_table: TableReader, tables: tuple[StarTable, ...] = STAR_TABLES
) -> DataFrame:
    """Union all tables, tagging rows with `table_name` and filling missing columns with null."""
    column_types = {
        column.name: column.type for table in tables for column in table.columns
    }
    null_exprs = {
        name: f"cast(NULL AS {dtype}) AS `{name}`"
        for name, dtype in column_types.items()
    }

    def read_with_union_schema(table: StarTable) -> DataFrame:
        select_exprs = null_exprs | {name: f"`{name}`" for name in table.names}
        return read_table(table).selectExpr(
            f"'{table.name}' AS table_name", *select_exprs.values()
        )

    return union_all(map(read_with_union_schema, tables))


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame; 0 for an empty table."""
    return df.agg(count("*").alias("row_count"))


def build_load_report(count_rows: TableReader) -> DataFrame:
    """Return `table_name` and `row_count` for each table, using `count_rows` to get the counts."""
    return union_all(
        count_rows(table).select(lit(table.name).alias("table_name"), "*")
        for table in (FACT, *DIMENSIONS)
    )


def count_table_rows(read_table: TableReader) -> DataFrame:
    """Build the load report by counting each table's rows in Spark."""
    return build_load_report(lambda table: row_count(read_table(table)))
