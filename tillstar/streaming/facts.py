"""Streaming fact table load that deduplicates resent sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from tillstar.model import EVENT_FIELDS, FACT
from tillstar.operators.star import build_fact_rows
from tillstar.runtime import new_work_dir
from tillstar.sinks.parquet_table import ParquetTable
from tillstar.sources.tables import read_table
from tillstar.streaming.deliveries import Deliveries
from tillstar.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    TableStream,
    make_append_writer,
)


def distinct_facts(events: DataFrame, path: str) -> TableStream:
    """Load one fact row per sale, including the event's `id`. Events that match on all 50 fields are duplicates.

    The RocksDB state store holds one SHA-256 digest per sale. An aggregation is used instead of
    `dropDuplicates` so that partial aggregation collapses a heavily duplicated event before the shuffle.
    A sale is new when its first-seen and last-seen batch timestamps are equal.
    """
    table = ParquetTable(
        events.sparkSession, f"{path}/table", f"id bigint, {FACT.schema}"
    )
    digest = expr(f"unhex(sha2(to_json(struct({', '.join(EVENT_FIELDS)})), 256))")
    sales_df = build_fact_rows(
        events.withColumn("digest", digest), "id", "digest"
    ).withColumn("seen_at", current_timestamp())
    distinct_df = sales_df.groupBy("digest", "id", *FACT.names).agg(
        expr("min(seen_at) = max(seen_at) AS is_new")
    )
    new_df = distinct_df.filter("is_new").select("id", *FACT.names)
    return TableStream(
        new_df,
        make_append_writer(table),
        path,
        table.read,
        "update",
        settings=ROCKSDB_STATE_SETTINGS,
    )


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each sale exactly once, even if it is resent in a later batch or after a restart."""
    work_dir = new_work_dir(spark, "distinct-facts")
    deliveries = Deliveries(
        read_table(spark, data_dir, "sale_events"), f"{work_dir}/topic", 2
    )
    job = distinct_facts(deliveries.topic.stream(), work_dir)
    deliveries.deliver()
    job.drain()
    deliveries.deliver()
    return job.drain()
