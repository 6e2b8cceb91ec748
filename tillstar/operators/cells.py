"""Cleaning, validation and casting of raw string fields into typed sale events."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, struct, when

from tillstar.functions.costly import prevent_filter_pushdown
from tillstar.functions.numbers import is_number_text, parse_number
from tillstar.functions.text import cleaned
from tillstar.model import EVENT_FIELDS, NUMERIC_FIELDS

BAD_CELLS_TYPE = "array<struct<field_name: string, raw_text: string, reason: string>>"


def conform_to_raw_schema(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Select the `keep` columns and the 50 event fields as strings, by exact name. Missing fields are null."""
    input_columns = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in input_columns else "NULL" for name in EVENT_FIELDS
    }
    return df.selectExpr(
        *keep,
        *(f"cast({expr} AS string) AS `{name}`" for name, expr in source_exprs.items()),
    )


def clean_fields(df: DataFrame, fields: Iterable[str] = EVENT_FIELDS) -> DataFrame:
    """Trim whitespace from the fields and replace blank values with null."""
    return df.withColumns({name: cleaned(name) for name in fields})


def cast_fields(df: DataFrame, fields: dict[str, str] = EVENT_FIELDS) -> DataFrame:
    """Clean the fields, cast the numeric ones and add a `bad_cells` column.

    A value that cannot be cast becomes null and is listed in `bad_cells`, in field order, with its
    raw text and the reason: `syntax` if it is not a number, `range` if it does not fit the target type.
    """
    numeric_fields = {
        name: dtype for name, dtype in fields.items() if dtype != "string"
    }
    validated_df = _validate_numeric_fields(df, numeric_fields)
    columns = [
        f"_typed_{name} AS {name}" if name in numeric_fields else name
        for name in df.columns
    ]
    return clean_fields(
        validated_df.selectExpr(*columns, "bad_cells"),
        [name for name in fields if name not in numeric_fields],
    )


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no invalid numeric values, cleaned and cast."""
    return cast_fields(df).filter("size(bad_cells) = 0").drop("bad_cells")


def get_invalid_rows(df: DataFrame) -> DataFrame:
    """Return the raw rows that have an invalid numeric value, with their `bad_cells`."""
    return (
        _validate_numeric_fields(df, NUMERIC_FIELDS)
        .selectExpr(*df.columns, "bad_cells")
        .filter("size(bad_cells) > 0")
    )


def _validate_numeric_fields(
    df: DataFrame, numeric_fields: dict[str, str]
) -> DataFrame:
    cleaned_df = df.withColumns(
        {f"_text_{name}": cleaned(name) for name in numeric_fields}
    )
    typed_df = cleaned_df.withColumns(
        {
            f"_typed_{name}": parse_number(f"_text_{name}", dtype)
            for name, dtype in numeric_fields.items()
        }
    )
    is_invalid = {
        name: f"(_text_{name} IS NOT NULL AND _typed_{name} IS NULL)"
        for name in numeric_fields
    }
    field_errors = [
        when(
            F.expr(is_invalid[name]),
            struct(
                F.expr(f"'{name}' AS field_name"),
                F.expr(f"`{name}` AS raw_text"),
                when(is_number_text(f"_text_{name}"), "range")
                .otherwise("syntax")
                .alias("reason"),
            ),
        )
        for name in numeric_fields
    ]
    bad_cells = when(
        F.expr(" OR ".join(is_invalid.values())), array_compact(array(*field_errors))
    ).otherwise(array())
    return typed_df.withColumn("bad_cells", prevent_filter_pushdown(bad_cells))
