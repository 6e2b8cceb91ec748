"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillstar.model import EVENT_SCHEMA, FACT, MESSAGE_SCHEMA
from tillstar.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
DEFAULT_KEYS = {
    "sale_customer_id": 1,
    "sale_seller_id": 1,
    "sale_product_id": 1,
    "store_name": "Shop",
    "supplier_name": "Mill",
}


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(arrow_table(schema, rows))


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create sale events numbered in input order, with defaults for all five dimension keys unless a row overrides them."""
    return table(
        spark,
        EVENT_SCHEMA,
        [
            {"seq": seq, "sent_at": NOON, **DEFAULT_KEYS, **row}
            for seq, row in enumerate(rows, 1)
        ],
    )


def messages(
    spark: SparkSession, payloads: Iterable[bytes | None], first_seq: int = 1
) -> DataFrame:
    return table(
        spark,
        MESSAGE_SCHEMA,
        [(seq, NOON, payload) for seq, payload in enumerate(payloads, first_seq)],
    )


def facts(spark: SparkSession, rows: Iterable[dict | tuple]) -> DataFrame:
    return table(spark, FACT.schema, rows)


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    return database(data_dir).sql(sql).fetchall()


def assert_matches(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = database(data_dir).sql(sql).to_arrow_table()
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    unexpected = _to_multiset(actual) - _to_multiset(expected)
    missing = _to_multiset(expected) - _to_multiset(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate losing all shuffle output once per job by reporting its worker as removed to the scheduler."""
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = set()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()
    scheduler = sc._jsc.sc().dagScheduler()

    def inject_worker_loss(n_seen: int) -> None:
        # Inject the failure at job submission, since it has no effect once the job's tasks have read their input.
        while not stop_event.wait(0.001):
            n_submitted = scheduler.numTotalJobs()
            if n_submitted > n_seen and affected_job_ids.isdisjoint(
                sc.statusTracker().getActiveJobsIds()
            ):
                scheduler.workerRemoved("worker", host, "lost for a test")
                affected_job_ids.update(range(n_seen, n_submitted))
                n_seen = n_submitted

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss, scheduler.numTotalJobs())
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_job_ids


def _to_multiset(rows: pa.Table) -> Counter:
    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        zip(*(map(normalize, column.to_pylist()) for column in rows.columns))
    )
