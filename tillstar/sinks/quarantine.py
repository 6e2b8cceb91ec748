"""Quarantine tables that store rejected input for manual review."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.model import PROVENANCE_FIELDS, to_ddl
from tillstar.operators.cells import BAD_CELLS_TYPE
from tillstar.sinks.parquet_table import ParquetTable

BAD_RECORD_COLUMNS = {
    "file_path": "string",
    "record_no": "bigint",
    "record_text": "string",
    "bad_cells": BAD_CELLS_TYPE,
}
DEAD_LETTERS_SCHEMA = f"{to_ddl(PROVENANCE_FIELDS)}, sent_at timestamp, payload binary, reason string, field_name string"
REJECTED_ROWS_SCHEMA = (
    f"{to_ddl(PROVENANCE_FIELDS)}, table_name string, reason string, row_json string"
)


class _CompactingTable(ParquetTable):
    """A table that rebalances before writing, to avoid small files when many tasks each produce a few rows."""

    def write(self, df: DataFrame, *partition_by: str) -> str:
        return super().write(df.hint("rebalance"), *partition_by)


class Quarantine:
    """Tables for CSV records with invalid numeric values, undecodable messages and rejected dimension rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.bad_records = _CompactingTable(
            spark, f"{path}/bad_records", to_ddl(BAD_RECORD_COLUMNS)
        )
        self.dead_letters = _CompactingTable(
            spark, f"{path}/dead_letters", DEAD_LETTERS_SCHEMA
        )
        self.refused_rows = _CompactingTable(
            spark, f"{path}/refused_rows", REJECTED_ROWS_SCHEMA
        )

    def clear(self) -> None:
        """Truncate all three tables."""
        for table in (self.bad_records, self.dead_letters, self.refused_rows):
            table.clear()
