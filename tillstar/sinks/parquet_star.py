"""A sink that stores the star schema as six Parquet tables under one directory."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.files import Folder
from tillstar.model import ARRIVAL_ORDER_FIELDS, STAR_TABLES, StarTable, to_ddl
from tillstar.operators.latest import latest_per_key
from tillstar.operators.star import row_count
from tillstar.runtime import run_concurrently
from tillstar.sinks.loads import CommitCallback, Load, with_arrival_order
from tillstar.sinks.parquet_table import ParquetTable

_LAUNCH_PATH_TEMPLATE = "launches/{}"


def get_storage_schema(table: StarTable) -> str:
    return f"{table.schema}, {to_ddl(ARRIVAL_ORDER_FIELDS)}"


class ParquetStar:
    """A `StarTarget` on any file system that Spark can write to."""

    def __init__(
        self, spark: SparkSession, path: str, tables: Iterable[StarTable] = STAR_TABLES
    ):
        self._spark = spark
        self._path = path
        self._tables = tuple(tables)

    def table(self, table: StarTable) -> ParquetTable:
        """Return the underlying `ParquetTable`. Columns missing from older files are read as null."""
        merge = (
            partial(
                latest_per_key, keys=[table.key.name], order=list(ARRIVAL_ORDER_FIELDS)
            )
            if table.keyed
            else None
        )
        return ParquetTable(
            self._spark, f"{self._path}/{table.name}", get_storage_schema(table), merge
        )

    def create(self) -> None:
        """Do nothing, since a table that has never been written reads as empty."""

    def reset(self) -> None:
        for table in self._tables:
            self.table(table).clear()

    def compact(self) -> None:
        """Rewrite each dimension with one row per key to avoid merging on read."""
        run_concurrently(
            self._spark,
            [self.table(table).compact for table in self._tables if table.keyed],
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of data folders that no current manifest references."""
        return [
            path
            for table in self._tables
            for path in self.table(table).unused_folders()
        ]

    def generation(self, launch_id: str | None = None) -> int:
        folder = Folder(self._spark, self._path)
        latest_generation = folder.last_number(_LAUNCH_PATH_TEMPLATE)
        if launch_id is None:
            return latest_generation
        for generation in range(latest_generation, 0, -1):
            if folder.read_text(_LAUNCH_PATH_TEMPLATE.format(generation)) == launch_id:
                return generation
        folder.write_text(
            _LAUNCH_PATH_TEMPLATE.format(latest_generation + 1), launch_id
        )
        return latest_generation + 1

    def last_batch(self, table: StarTable, writer: str) -> int | None:
        return self.table(table).last_batch(writer)

    def stage(self, table: StarTable, df: DataFrame, load: Load) -> CommitCallback:
        return self.table(table).stage(with_arrival_order(df, self), load)

    def read(self, table: StarTable, with_seq: bool = False) -> DataFrame:
        return (
            self.table(table)
            .read()
            .drop(
                *(
                    ARRIVAL_ORDER_FIELDS.keys() - {"seq"}
                    if with_seq
                    else ARRIVAL_ORDER_FIELDS
                )
            )
        )

    def count(self, table: StarTable) -> DataFrame:
        return row_count(self.read(table))
