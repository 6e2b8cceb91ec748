"""Prepare staged rows and messages for loading: schema conformance, cleaning, type casting and decoding."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, size

from tillstar.functions.dates import parsed_date
from tillstar.model import DECIMAL_FIELDS, INTEGER_FIELDS, NUMERIC_FIELDS
from tillstar.operators.cells import (
    get_invalid_rows,
    clean_fields,
    conform_to_raw_schema,
    get_valid_rows,
    cast_fields,
)
from tillstar.operators.messages import decode
from tillstar.runtime import run_concurrently, repartition_if_small, written
from tillstar.sources.tables import read_table
from tillstar.workspace import Workspace


def split_staged_rows(
    raw_df: DataFrame, typed_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Quarantine rows with invalid numbers unchanged, and clean, cast and write the rest to the typed table."""
    write_tasks = [
        partial(written, get_valid_rows(raw_df), typed_path),
        partial(written, get_invalid_rows(raw_df), quarantine_path),
    ]
    typed_df, quarantined_df = run_concurrently(raw_df.sparkSession, write_tasks)
    return typed_df, quarantined_df


def bad_number_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staged rows into typed and quarantine tables, and return one row per invalid cell."""
    workspace = Workspace(spark, "staging")
    raw_df = repartition_if_small(read_table(spark, data_dir, "raw_rows"))
    _, quarantined_df = split_staged_rows(
        raw_df, workspace.path("typed"), workspace.path("quarantine")
    )
    return quarantined_df.select("seq", inline("bad_cells"))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the typed events to the staging schema: `seq` and exactly the 50 event fields as strings."""
    return conform_to_raw_schema(
        read_table(spark, data_dir, "sale_events"), keep=["seq"]
    )


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from every cell of the staged rows and replace blank values with null."""
    return clean_fields(read_table(spark, data_dir, "raw_rows"))


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the twelve numeric fields of the staged rows and count invalid cells per row."""
    return _coerce(spark, data_dir, NUMERIC_FIELDS)


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the eight integer fields of the staged rows, truncating toward zero, and count invalid cells per row."""
    return _coerce(spark, data_dir, INTEGER_FIELDS)


def coerce_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the four decimal fields of the staged rows, rounding to their scale, and count invalid cells per row."""
    return _coerce(spark, data_dir, DECIMAL_FIELDS)


def parse_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw date string, parsed date and status (valid, missing or invalid)."""
    events_df = read_table(spark, data_dir, "sale_events")
    parsed_df = events_df.select(
        "seq",
        col("sale_date").alias("date_text"),
        parsed_date("sale_date").alias("sale_date"),
    )
    status_expr = "CASE WHEN sale_date IS NOT NULL THEN 'valid' WHEN date_text IS NULL THEN 'missing' ELSE 'invalid' END"
    return parsed_df.withColumn("status", expr(status_expr))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid message in the retained topic into a typed event."""
    return decode(
        repartition_if_small(read_table(spark, data_dir, "topic_messages"))
    ).drop("sent_at")


def _coerce(spark: SparkSession, data_dir: str, fields: dict[str, str]) -> DataFrame:
    raw_df = read_table(spark, data_dir, "raw_rows").select("seq", *fields)
    return cast_fields(raw_df, fields).withColumn("bad_cells", size("bad_cells"))
