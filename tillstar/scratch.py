"""Intermediate tables that survive executor loss and are deleted once they are no longer needed."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillstar.files import ScratchFolder
from tillstar.runtime import session_settings, get_shared_dir

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# For rows with megabytes of compressed data each. Small row groups limit writer and reader memory usage.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class ScratchSpace:
    """Context manager that stores temporary tables under the shared directory and deletes them on exit.

    A DataFrame used after the `with` block must not depend on these tables; materialize it with `result` first.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = f"{get_shared_dir(spark)}/tillstar"
        self._folder = ScratchFolder(spark, self._parent, "scratch")
        self._numbers = count()
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def table(self, df: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
        """Materialize the DataFrame as a temporary Parquet table and read it back."""
        name = str(next(self._numbers))
        materialized_df = materialize_to_parquet(
            df, f"{self._folder.path}/{name}", options
        )
        self._names[materialized_df] = name
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete temporary tables that will not be read again."""
        for table in tables:
            self._folder.remove(self._names.pop(table))

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame like `table`, but in a directory that is not deleted on exit."""
        return materialize_to_parquet(
            df, ScratchFolder(self._spark, self._parent, "step").path
        )


def materialize_to_parquet(
    df: DataFrame, path: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write the DataFrame to a new Parquet directory, clean up its shuffle files, and read it back."""
    with session_settings(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        df.write.options(**(options or {"compression": "zstd"})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
