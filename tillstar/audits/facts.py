"""Data quality audits for the sales fact table, which is loaded without validation or a primary key."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, row_number, struct, xxhash64

from tillstar.functions.numbers import money_sum
from tillstar.model import FACT, ID_DIMENSIONS, StarTable
from tillstar.operators.joins import join_lookup_tables
from tillstar.operators.ordered import with_running_totals
from tillstar.operators.star import TableReader, union_all
from tillstar.sources.tables import read_stored, read_table


def find_orphan_keys(reader: TableReader, dimension: StarTable) -> DataFrame:
    """Return the fact count and revenue for each foreign key missing from the dimension, including null."""
    key = dimension.key.name
    key_totals = (
        reader(FACT)
        .groupBy(key)
        .agg(count("*").alias("facts"), money_sum("total_price").alias("revenue"))
    )
    orphans = key_totals.join(reader(dimension), key, "left_anti")
    return orphans.selectExpr(
        f"'{dimension.name}' AS table_name", f"{key} AS missing_id", "facts", "revenue"
    )


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Return each group of duplicate facts with its row count (`copies`) and overcounted revenue."""
    duplicates = (
        facts.groupBy(*FACT.names).agg(count("*").alias("copies")).filter("copies > 1")
    )
    return duplicates.selectExpr(
        "*", "cast(total_price * (copies - 1) AS decimal(22,2)) AS surplus_revenue"
    )


def find_price_outliers(facts: DataFrame, factor: int = 10) -> DataFrame:
    """Return facts whose unit price is more than `factor` times above or below the product's exact lower median."""
    priced_facts = facts.filter(
        "product_id IS NOT NULL AND quantity > 0 AND total_price > 0"
    ).selectExpr("*", "cast(total_price / quantity AS decimal(12,2)) AS unit_price")
    price_counts = priced_facts.groupBy("product_id", "unit_price").count()
    running_counts = with_running_totals(
        price_counts, ["product_id"], ["unit_price"], {"reached": col("count")}
    )
    medians = running_counts.filter(
        "(reached_total + 1) DIV 2 BETWEEN reached - count + 1 AND reached"
    )
    joined = join_lookup_tables(
        priced_facts,
        {"product_id": medians.selectExpr("product_id", "unit_price AS median_price")},
    )
    return joined.filter(
        f"unit_price > {factor} * median_price OR median_price > {factor} * unit_price"
    )


def sample_per_store(
    events: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` events per store. The sample depends on `seq` and the seed, not on row order.

    Spark applies a ranking window's limit in each task before the shuffle, so only the top-ranked
    rows of a large store are shuffled.
    """
    rows = events.select(struct("store_name").alias("store"), "seq")
    window = Window.partitionBy("store")
    ranked = rows.withColumn(
        "draw", row_number().over(window.orderBy(xxhash64("seq", lit(seed)), "seq"))
    )
    sampled = ranked.filter(col("draw") <= sample_size).withColumn(
        "pick_no", row_number().over(window.orderBy("seq"))
    )
    store_counts = rows.groupBy("store").agg(count("*").alias("store_events"))
    return sampled.join(store_counts, "store").select(
        "store.store_name", "pick_no", "seq", "store_events"
    )


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in the stored facts, such as those left by a failed dimension load."""
    return union_all(
        find_orphan_keys(partial(read_stored, spark, data_dir), dimension)
        for dimension in ID_DIMENSIONS
    )


def fact_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure potential overcounting in the stored facts caused by replays and redelivered events."""
    return find_duplicate_facts(read_stored(spark, data_dir, FACT))


def fact_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored facts whose unit price differs from the product's median by more than a factor of ten."""
    return find_price_outliers(read_stored(spark, data_dir, FACT))


def store_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 events per store for manual review."""
    return sample_per_store(read_table(spark, data_dir, "sale_events"))
