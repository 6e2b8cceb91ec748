"""Working directory for a single job run's topic, tables and checkpoints."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillstar.runtime import new_work_dir
from tillstar.sinks.parquet_star import ParquetStar
from tillstar.sinks.parquet_table import ParquetTable
from tillstar.sinks.quarantine import Quarantine
from tillstar.sources.topic import FolderTopic


class Workspace:
    """A new working directory under the session's shared directory, for jobs without an explicit output path."""

    def __init__(self, spark: SparkSession, job_name: str):
        self.spark = spark
        self._root = new_work_dir(spark, job_name)

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), schema, merge)

    @cached_property
    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path("topic"))

    @cached_property
    def star(self) -> ParquetStar:
        return ParquetStar(self.spark, self.path("star"))

    @cached_property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, self.path("quarantine"))
