"""JDBC access. Bulk reads and writes run on executors; individual statements run in driver-side transactions."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from string import ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tillstar.files import Folder
from tillstar.model import StarColumn
from tillstar.runtime import is_local, get_shared_dir

SETTINGS_PREFIX = "spark.tillstar.jdbc"


class Transaction:
    """Executes SQL statements on a single open JDBC connection."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, *params: object) -> None:
        with self._prepared(sql, params) as statement:
            statement.execute()

    def execute_each(self, sql: str, rows: Sequence[tuple]) -> list[int]:
        """Execute the statement once per row in a single batch, and return each execution's update count."""
        with self._prepared(sql, ()) as statement:
            for row in rows:
                for index, value in enumerate(row, 1):
                    statement.setObject(index, value)
                statement.addBatch()
            return list(statement.executeBatch())

    def number(self, sql: str, *params: object) -> int:
        """Run a single-row query and return its first column as an integer, or 0 if it is null."""
        with self._prepared(sql, params) as statement:
            result = statement.executeQuery()
            result.next()
            return result.getLong(1)

    def stored_case(self) -> Callable[[str], str]:
        """Return the case conversion that the database applies to unquoted identifiers."""
        return (
            str.upper
            if self._connection.getMetaData().storesUpperCaseIdentifiers()
            else str.lower
        )

    def columns(self, schema: str | None, table: str) -> set[str]:
        """Return the table's lowercase column names, or an empty set if the table does not exist."""
        metadata = self._connection.getMetaData()
        fold_case = self.stored_case()
        result = metadata.getColumns(
            None,
            fold_case(schema) if schema else self._connection.getSchema(),
            fold_case(table),
            None,
        )
        names = set()
        while result.next():
            names.add(result.getString("COLUMN_NAME").lower())
        result.close()
        return names

    @contextmanager
    def _prepared(self, sql: str, params: tuple) -> Iterator:
        statement = self._connection.prepareStatement(sql)
        try:
            for index, value in enumerate(params, 1):
                statement.setObject(index, value)
            yield statement
        finally:
            statement.close()


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `properties` holds `user`, `password` and the `driver` class name.

    `connections` limits how many tasks read or write a table concurrently.
    """

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 8
    rows_per_insert: int = 10_000

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on failure."""
        jvm = self.spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(self.properties)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def insert(self, table: str, df: DataFrame) -> None:
        """Append the DataFrame to the table from the executors. A retried task may insert duplicate rows."""
        with self.transaction() as transaction:
            renamed_df = df.toDF(*map(transaction.stored_case(), df.columns))
        writer = renamed_df.write.options(
            numPartitions=self.connections, batchsize=self.rows_per_insert
        )
        writer.jdbc(self.url, self.qualified(table), "append", self.properties)

    def select(self, table: str, partition_col: StarColumn | None) -> DataFrame:
        """Read the table, range-partitioned on an indexed column if given. Otherwise a single scan is cheapest."""
        predicates = ["1 = 1"]
        if partition_col and (bounds := self._cuts(table, partition_col)):
            name = partition_col.name
            inner_ranges = [
                f"{name} >= {low} AND {name} < {high}" for low, high in pairwise(bounds)
            ]
            predicates = [
                f"{name} IS NULL",
                f"{name} < {bounds[0]}",
                *inner_ranges,
                f"{name} >= {bounds[-1]}",
            ]
        properties = {"fetchsize": str(self.rows_per_insert), **self.properties}
        df = self.spark.read.jdbc(
            self.url,
            self.qualified(table),
            predicates=predicates,
            properties=properties,
        )
        return df.toDF(*map(str.lower, df.columns))

    def count(self, table: str) -> DataFrame:
        """Return a single-row DataFrame with `row_count`, pushing the count down to the database."""
        query = f"(SELECT COUNT(*) AS n FROM {self.qualified(table)}) counted"
        count_df = self.spark.read.jdbc(self.url, query, properties=self.properties)
        return count_df.toDF("n").selectExpr("bigint(n) AS row_count")

    def _cuts(self, table: str, column: StarColumn) -> list[int] | list[str]:
        """Return partition boundaries, as SQL literals, that split the column into one range per connection."""
        indices = range(1, self.connections)
        if column.type == "string":
            return sorted(
                {
                    f"'{ascii_uppercase[i * len(ascii_uppercase) // self.connections]}'"
                    for i in indices
                }
            )
        with self.transaction() as transaction:
            bound_queries = (
                f"SELECT {agg}({column.name}) FROM {self.qualified(table)}"
                for agg in ("MIN", "MAX")
            )
            low, high = map(transaction.number, bound_queries)
        return sorted(
            {low + (high - low) * i // self.connections for i in indices} - {low}
        )


def create_schema(spark: SparkSession) -> Database:
    """Create an empty schema in the database configured by the session's `spark.tillstar.jdbc.*` settings.

    A local session without those settings falls back to the embedded Derby database that ships with Spark.
    That database is only accessible in-process, so a cluster must be configured with a database server.
    """
    keys = ("url", "user", "password", "driver")
    settings = {
        key: value
        for key in keys
        if (value := spark.conf.get(f"{SETTINGS_PREFIX}.{key}", None))
    }
    url = settings.pop("url", None) or _get_embedded_url(spark)
    database = Database(spark, url, settings, schema=f"tillstar_{uuid.uuid4().hex}")
    with database.transaction() as transaction:
        transaction.execute(f"CREATE SCHEMA {database.schema}")
    return database


def _get_embedded_url(spark: SparkSession) -> str:
    folder = Folder(
        spark,
        f"{get_shared_dir(spark)}/tillstar/database-{spark.sparkContext.applicationId}",
    )
    if not (is_local(spark) and folder.path.startswith("file:")):
        raise RuntimeError(
            f"Executors cannot reach an embedded database. Set {SETTINGS_PREFIX}.url."
        )
    folder.create()
    derby_home = folder.path.removeprefix("file:")
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{derby_home}/derby.log"
    )
    return f"jdbc:derby:{derby_home}/star;create=true"
