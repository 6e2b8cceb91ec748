"""Streaming alerts for unknown dimension keys, large price changes and double charges."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, min_by, unix_micros

from tillstar.files import Folder
from tillstar.functions.dates import time_bucket
from tillstar.model import ID_DIMENSIONS
from tillstar.operators.joins import skew_join
from tillstar.operators.latest import latest_per_key
from tillstar.operators.ordered import with_previous_row
from tillstar.operators.star import TableReader, build_fact_rows, union_all
from tillstar.plans.loading import stage_and_commit
from tillstar.runtime import cached, new_work_dir
from tillstar.sinks.loads import Load
from tillstar.sinks.parquet_table import ParquetTable
from tillstar.sources.tables import read_stored, read_table, stream_table
from tillstar.streaming.deliveries import Deliveries
from tillstar.streaming.runner import TableStream

_SECONDS_PER_DAY = 86_400
_NEW_KEYS_SCHEMA = "table_name string, entity_id bigint, first_seq bigint, first_sent_at timestamp, events bigint"
_PRICE_CHANGES_SCHEMA = "seq bigint, product_id bigint, previous_seq bigint, old_price decimal(10,2), new_price decimal(10,2)"
_PRICES_SCHEMA = "product_id bigint, seq bigint, price decimal(10,2)"
_CHARGE_KEY_COLUMNS = ["customer_id", "seller_id", "product_id", "total_price"]
_CHARGE_SCHEMA = (
    "customer_id bigint, seller_id bigint, product_id bigint, total_price decimal(12,2)"
)


def new_keys(events: DataFrame, read_dimension: TableReader, path: str) -> TableStream:
    """Report customer, product and seller IDs missing from their dimension, with their first event and event count.

    IDs are aggregated before the lookup, so a hot key is looked up once per batch. Known IDs need no state,
    and counts for unknown IDs are summed in the output table. The batch's IDs are the build side of the
    semi join, so no dimension is shuffled as long as they are small enough to broadcast.
    """
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.key.field}" for dimension in ID_DIMENSIONS
    )
    unpivot_expr = (
        f"stack({len(ID_DIMENSIONS)}, {stack_args}) AS (table_name, entity_id)"
    )
    occurrences_df = events.selectExpr(
        unpivot_expr, "seq AS first_seq", "sent_at AS first_sent_at", "1L AS events"
    )
    keys = ["table_name", "entity_id"]

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        first_sent_at = min_by("first_sent_at", "first_seq").alias("first_sent_at")
        aggregates = (
            F.min("first_seq").alias("first_seq"),
            first_sent_at,
            F.sum("events").alias("events"),
        )
        return df.groupBy(*keys).agg(*aggregates)

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        known_df = union_all(
            read_dimension(dimension).selectExpr(
                f"'{dimension.name}' AS table_name",
                f"{dimension.key.name} AS entity_id",
            )
            for dimension in ID_DIMENSIONS
        )
        with cached(aggregate_by_key(batch_df)) as counts_df:
            table.append(
                counts_df.join(
                    known_df.join(counts_df, keys, "left_semi"), keys, "left_anti"
                ),
                load,
            )

    table = ParquetTable(
        events.sparkSession, f"{path}/table", _NEW_KEYS_SCHEMA, aggregate_by_key
    )
    return TableStream(
        occurrences_df.filter("entity_id IS NOT NULL"), write_batch, path, table.read
    )


def price_jumps(events: DataFrame, path: str, min_percent: int = 20) -> TableStream:
    """Report events that change a product's list price by at least `min_percent`. Batches must arrive in `seq` order.

    The latest prices are stored in a table instead of per-key state, so a product's events need not go through
    a single task. Alerts are committed first, so a retry still reads the prices from before the batch.
    """
    spark = events.sparkSession
    alerts_table = ParquetTable(spark, f"{path}/table", _PRICE_CHANGES_SCHEMA)
    get_latest = partial(latest_per_key, keys=["product_id"])
    prices_table = ParquetTable(
        spark, f"{path}/last_prices", _PRICES_SCHEMA, get_latest
    )

    def detect_jumps(prices_df: DataFrame) -> DataFrame:
        previous_df = prices_table.read(prices_df.select("product_id").distinct())
        combined_df = prices_df.selectExpr("*", "true AS fresh").unionByName(
            previous_df.selectExpr("*", "false AS fresh")
        )
        pairs_df = with_previous_row(
            combined_df, ["product_id"], ["seq"], 2 * prices_df.count()
        ).filter("fresh")
        changes_df = pairs_df.selectExpr(
            "seq",
            "product_id",
            "previous.seq AS previous_seq",
            "previous.price AS old_price",
            "price AS new_price",
        )
        return changes_df.filter(
            f"new_price != old_price AND abs(new_price - old_price) * 100 >= abs(old_price) * {min_percent}"
        )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df) as prices_df:
            stage_fns = [
                partial(alerts_table.stage, detect_jumps(prices_df), load),
                partial(prices_table.stage, get_latest(prices_df), load),
            ]
            stage_and_commit(spark, stage_fns)

    price_events_df = events.selectExpr(
        "sale_product_id AS product_id", "seq", "product_price AS price"
    ).dropna()
    return TableStream(price_events_df, write_batch, path, alerts_table.read)


def double_charges(
    events: DataFrame, path: str, window_seconds: int = 600
) -> TableStream:
    """Report event pairs with the same customer, seller, product and positive total, sent within `window_seconds`.

    Each charge is joined only to its own and the two adjacent time buckets, so the cost scales with the number of
    matches. Charge history is partitioned by day and never expires; a batch reads only the partitions it needs.
    """
    spark = events.sparkSession
    pairs_table = ParquetTable(
        spark, f"{path}/table", f"first_seq bigint, second_seq bigint, {_CHARGE_SCHEMA}"
    )
    history_dir = Folder(spark, f"{path}/charges")
    schema = f"{_CHARGE_SCHEMA}, slot bigint, seq bigint, micros bigint"
    day_expr = f"floor(slot * {window_seconds} / {_SECONDS_PER_DAY}) AS day"

    def find_pairs(new_df: DataFrame, load: Load) -> DataFrame:
        probe_df = new_df.withColumn(
            "slot", explode(expr("array(slot - 1, slot, slot + 1)"))
        )
        partitions = [
            f"day={row.day}"
            for row in probe_df.selectExpr(day_expr).distinct().collect()
        ]
        partition_paths = [
            f"{history_dir.path}/{name}"
            for name in partitions
            if history_dir.exists(name)
        ]
        # A retried batch may have appended its charges twice, so deduplicate the history.
        history_df = spark.read.schema(f"{schema}, batch_no bigint").parquet(
            *partition_paths
        )
        previous_df = (
            history_df.filter(col("batch_no") < load.batch).drop("batch_no").distinct()
        )
        candidates_df = previous_df.selectExpr("*", "false AS fresh").unionByName(
            new_df.selectExpr("*", "true AS fresh")
        )
        candidates_df = candidates_df.withColumnsRenamed(
            {"seq": "other_seq", "micros": "other_micros"}
        )
        return (
            skew_join(
                probe_df,
                candidates_df,
                [*_CHARGE_KEY_COLUMNS, "slot"],
                many_to_many=True,
                keys_like=candidates_df,
            )
            .filter(
                f"abs(micros - other_micros) <= {window_seconds * 1_000_000} AND (NOT fresh OR other_seq < seq)"
            )
            .selectExpr(
                "least(seq, other_seq) AS first_seq",
                "greatest(seq, other_seq) AS second_seq",
                *_CHARGE_KEY_COLUMNS,
            )
        )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df) as new_df:
            commit = pairs_table.stage(find_pairs(new_df, load), load)
            by_day_df = new_df.selectExpr(
                "*", f"{load.batch}L AS batch_no", day_expr
            ).hint("rebalance", "day")
            by_day_df.write.mode("append").partitionBy("day").parquet(history_dir.path)
            commit()

    charges_df = (
        build_fact_rows(events, "sent_at")
        .dropna(subset=_CHARGE_KEY_COLUMNS)
        .filter("total_price > 0")
    )
    time_cols = [
        time_bucket("sent_at", window_seconds).alias("slot"),
        unix_micros("sent_at").alias("micros"),
    ]
    return TableStream(
        charges_df.select(*_CHARGE_KEY_COLUMNS, "seq", *time_cols),
        write_batch,
        path,
        pairs_table.read,
    )


def stream_new_key_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, products and sellers in the event stream that are missing from the stored dimensions."""
    events = stream_table(spark, data_dir, "sale_events")
    return new_keys(
        events, partial(read_stored, spark, data_dir), new_work_dir(spark, "new-keys")
    ).drain()


def stream_price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report list price changes of 20% or more, processing the events in three ordered batches."""
    work_dir = new_work_dir(spark, "price-alerts")
    events = read_table(spark, data_dir, "sale_events").select(
        "seq", "sale_product_id", "product_price"
    )
    deliveries = Deliveries(events, f"{work_dir}/topic", 3, in_order=True)
    return deliveries.run(price_jumps(deliveries.topic.stream(), work_dir))


def stream_double_charge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of sale events that look like the same purchase charged twice within ten minutes."""
    return double_charges(
        stream_table(spark, data_dir, "sale_events"),
        new_work_dir(spark, "double-charges"),
    ).drain()
