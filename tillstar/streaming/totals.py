"""Streaming aggregate tables. No watermarks are set, so late-arriving sales are always counted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, window

from tillstar.functions.dates import parsed_date, time_bucket
from tillstar.functions.numbers import money_sum, unit_sum
from tillstar.model import NUMERIC_FIELDS
from tillstar.operators.messages import parse_messages, is_malformed, payload_size
from tillstar.runtime import new_work_dir
from tillstar.sinks.parquet_table import ParquetTable
from tillstar.sources.tables import read_table, stream_table
from tillstar.streaming.deliveries import Deliveries
from tillstar.streaming.runner import (
    TableStream,
    make_append_writer,
    build_upsert_stream,
)

SESSION_GAP_SECONDS = 30 * 60
SESSIONS_SCHEMA = "customer_id bigint, session_start timestamp, session_end timestamp, events bigint, revenue decimal(22,2)"


def daily_store_revenue(events: DataFrame, path: str) -> TableStream:
    """Aggregate event count, units and revenue per store and sale date. Each batch writes only updated rows."""
    totals = events.groupBy(
        "store_name", parsed_date("sale_date").alias("sale_date")
    ).agg(
        count("*").alias("events"),
        unit_sum("sale_quantity").alias("units"),
        money_sum("sale_total_price").alias("revenue"),
    )
    return build_upsert_stream(totals, ["store_name", "sale_date"], path)


def build_topic_monitor(
    messages: DataFrame,
    path: str,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> TableStream:
    """Aggregate total, empty and malformed message counts and payload bytes per sliding window on `sent_at`."""
    parsed_df = parse_messages(messages, NUMERIC_FIELDS).select(
        "sent_at", "reason", payload_size().alias("payload_bytes")
    )
    totals = parsed_df.groupBy(
        window("sent_at", window_duration, slide_duration)["start"].alias(
            "window_start"
        )
    ).agg(
        count("*").alias("messages"),
        count_if(col("reason") == "empty").alias("empty_messages"),
        count_if(is_malformed()).alias("malformed_messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
    return build_upsert_stream(totals, ["window_start"], path)


def customer_sessions(
    events: DataFrame, path: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> TableStream:
    """Sessionize each customer's events, splitting on gaps over `gap_seconds`. A late event may merge two sessions.

    Events in the same `gap_seconds`-wide time bucket always share a session, so they are pre-aggregated. This
    leaves at most one row per customer, bucket and batch, even for high-volume accounts.
    """
    merge = partial(_merge_sessions, gap_seconds=gap_seconds)
    table = ParquetTable(events.sparkSession, f"{path}/table", SESSIONS_SCHEMA, merge)

    def sessionize(batch_df: DataFrame) -> DataFrame:
        buckets = batch_df.groupBy(
            col("sale_customer_id").alias("customer_id"),
            time_bucket("sent_at", gap_seconds),
        )
        return merge(
            buckets.agg(
                F.min("sent_at").alias("session_start"),
                F.max("sent_at").alias("session_end"),
                count("*").alias("events"),
                money_sum("sale_total_price").alias("revenue"),
            )
        )

    sales = events.filter("sale_customer_id IS NOT NULL").select(
        "sale_customer_id", "sent_at", "sale_total_price"
    )
    return TableStream(
        sales,
        make_append_writer(table, lambda batch_df, _: sessionize(batch_df)),
        path,
        table.read,
    )


def stream_daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily store revenue stream over out-of-order events and return the final table."""
    work_dir = new_work_dir(spark, "store-revenue")
    required_columns = [
        "seq",
        "store_name",
        "sale_date",
        "sale_quantity",
        "sale_total_price",
    ]
    deliveries = Deliveries(
        read_table(spark, data_dir, "sale_events").select(required_columns),
        f"{work_dir}/topic",
        2,
    )
    return deliveries.run(daily_store_revenue(deliveries.topic.stream(), work_dir))


def stream_topic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained topic's volume and parse failures in one-hour windows that slide every 15 minutes."""
    return build_topic_monitor(
        stream_table(spark, data_dir, "topic_messages"),
        new_work_dir(spark, "topic-monitor"),
    ).drain()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the sale event stream and return all customer sessions, including open ones."""
    return customer_sessions(
        stream_table(spark, data_dir, "sale_events"), new_work_dir(spark, "sessions")
    ).drain()


def _merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each customer's partial sessions that overlap or are at most `gap_seconds` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("session_start") - unix_micros(previous_max_end)
    flagged_df = partial_sessions.withColumn(
        "opens", gap_micros > gap_seconds * 1_000_000
    )
    return (
        flagged_df.withColumn("session_no", count_if("opens").over(customer_window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            money_sum("revenue").alias("revenue"),
        )
        .drop("session_no")
    )
