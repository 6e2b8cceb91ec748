"""Approximate aggregations that use bounded-size sketches to avoid shuffling every distinct value."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tillstar.model import DIMENSIONS, FACT
from tillstar.operators.labels import pad_with_labels
from tillstar.runtime import new_work_dir, written
from tillstar.sources.tables import read_stored, read_table

# 2^14 registers (at most 16 KiB) give a standard error of 0.8% for distinct counts.
HLL_LG_CONFIG_K = 14
# This sketch size bounds the quantile rank error at about 0.02% of the row count.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A large scan yields one sketch per task. Pre-merge them in this many buckets to avoid a single-task bottleneck.
MERGE_BUCKETS = 512


def estimate_dimension_cardinality(events_df: DataFrame) -> DataFrame:
    """Return each dimension's count of events with a non-null key and its approximate distinct key count."""
    by_bucket = _group_by_salted_key(_unpivot_dimension_keys(events_df), "table_name")
    partial_df = by_bucket.agg(
        count("*").alias("events"), _hll_sketch("key_text").alias("keys")
    )
    padded_df = pad_with_labels(
        partial_df, "table_name", [dimension.name for dimension in DIMENSIONS]
    )
    return padded_df.groupBy("table_name").agg(
        coalesce(F.sum("events"), lit(0)).alias("keyed_events"),
        hll_sketch_estimate(hll_union_agg("keys")).alias("approx_keys"),
    )


def build_daily_buyer_sketches(facts_df: DataFrame) -> DataFrame:
    """Return each day's count of facts with a customer ID and a mergeable HLL sketch of those IDs."""
    by_day = facts_df.dropna(subset=["customer_id", "sale_date"]).groupBy("sale_date")
    return by_day.agg(
        count("*").alias("facts"), _hll_sketch("customer_id").alias("buyers")
    )


def roll_up_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, month and year using only the daily sketches."""
    periods_expr = "stack(3, 'day', sale_date, 'month', trunc(sale_date, 'month'), 'year', trunc(sale_date, 'year'))"
    return (
        sketches_df.selectExpr(
            "facts", "buyers", f"{periods_expr} AS (grain, period_start)"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("facts").alias("facts"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def estimate_sale_quantiles(events_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of sale totals per category. Each estimate is an observed value."""
    by_bucket = _group_by_salted_key(
        events_df.filter("sale_total_price IS NOT NULL"), "product_category"
    )
    sketch = expr(
        f"kll_sketch_agg_bigint(bigint(sale_total_price * 100), {QUANTILE_SKETCH_SIZE}) AS cents"
    )
    partial_df = by_bucket.agg(count("*").alias("events"), sketch)
    merged_sketch = expr(
        f"kll_merge_agg_bigint(cents, {QUANTILE_SKETCH_SIZE}) AS cents"
    )
    categories_df = partial_df.groupBy("product_category").agg(
        F.sum("events").alias("events"), merged_sketch
    )
    quantile_exprs = [
        f"cast(kll_sketch_get_quantile_bigint(cents, {probability}D) * 0.01 AS decimal(12,2)) AS {name}"
        for name, probability in QUANTILES.items()
    ]
    return categories_df.selectExpr("product_category", "events", *quantile_exprs)


def find_hot_keys(events_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent keys of each dimension, with their event counts.

    Counts are exact regardless of key distribution: each task pre-aggregates by key before the shuffle
    and emits only its local top N after it.
    """
    counts_df = (
        _unpivot_dimension_keys(events_df)
        .groupBy("table_name", "key_text")
        .agg(count("*").alias("approx_events"))
    )
    rank = row_number().over(
        Window.partitionBy("table_name").orderBy(desc("approx_events"), "key_text")
    )
    return counts_df.select(
        "table_name", rank.alias("place"), "key_text", "approx_events"
    ).filter(col("place") <= top_n)


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's key cardinality from the events, before running the load."""
    return estimate_dimension_cardinality(read_table(spark, data_dir, "sale_events"))


def approx_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily buyer sketches and roll them up into daily, monthly and yearly estimates."""
    sketches_df = build_daily_buyer_sketches(read_stored(spark, data_dir, FACT))
    return roll_up_buyers(written(sketches_df, new_work_dir(spark, "buyer-sketches")))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale totals per product category."""
    return estimate_sale_quantiles(read_table(spark, data_dir, "sale_events"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten keys that receive the most upserts in each dimension."""
    return find_hot_keys(read_table(spark, data_dir, "sale_events"))


def _unpivot_dimension_keys(events_df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{dimension.name}', string({dimension.key.field})" for dimension in DIMENSIONS
    )
    return events_df.selectExpr(
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (table_name, key_text)"
    ).dropna()


def _group_by_salted_key(df: DataFrame, key: str) -> GroupedData:
    return df.withColumn(
        "lane", pmod(spark_partition_id(), lit(MERGE_BUCKETS))
    ).groupBy(key, "lane")


def _hll_sketch(col_name: str) -> Column:
    # Hash values first because the sketch ignores empty strings, which are valid keys.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), HLL_LG_CONFIG_K
    )
