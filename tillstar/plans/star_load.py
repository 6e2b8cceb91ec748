"""Batch loads of the star schema from typed sale events, and the load report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.model import CUSTOMER, FACT, PRODUCT, SELLER, STORE, SUPPLIER, StarTable
from tillstar.operators.latest import latest_per_key
from tillstar.operators.star import row_count, count_table_rows, stacked
from tillstar.plans.loading import load_events, load_stored, build_table_rows
from tillstar.sinks.loads import Load
from tillstar.sources.tables import read_stored, read_table
from tillstar.workspace import Workspace


def star_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the star schema from the stored tables, truncate it, reload it from the events and return all rows."""
    workspace = Workspace(spark, "reset-reload")
    load_stored(spark, data_dir, workspace.star)
    workspace.star.reset()
    load_events(
        read_table(spark, data_dir, "sale_events"),
        workspace.star,
        workspace.quarantine,
        Load.new(),
    )
    return stacked(workspace.star.read)


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the events into the stored star schema and return all rows. The load is retried, which is a no-op."""
    workspace = Workspace(spark, "incremental-load")
    load_stored(spark, data_dir, workspace.star)
    run_load = partial(
        load_events,
        read_table(spark, data_dir, "sale_events"),
        workspace.star,
        workspace.quarantine,
        Load.new(),
    )
    run_load()
    run_load()
    return stacked(workspace.star.read)


def star_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the six stored tables."""
    return count_table_rows(partial(read_stored, spark, data_dir))


def star_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the six stored tables."""
    return stacked(partial(read_stored, spark, data_dir))


def stored_fact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the stored fact table."""
    return row_count(read_stored(spark, data_dir, FACT))


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events into an empty star schema and return the row counts of its six tables."""
    workspace = Workspace(spark, "load-and-report")
    load_events(
        read_table(spark, data_dir, "sale_events"),
        workspace.star,
        workspace.quarantine,
        Load.new(),
    )
    return count_table_rows(workspace.star.read)


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the customer dimension, keeping the latest valid row per customer ID."""
    return _load_table(spark, data_dir, CUSTOMER)


def dim_seller_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the seller dimension, keeping the latest valid row per seller ID."""
    return _load_table(spark, data_dir, SELLER)


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product dimension, keeping the latest valid row per product ID."""
    return _load_table(spark, data_dir, PRODUCT)


def dim_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the store dimension, keeping the latest valid row per exact store name."""
    return _load_table(spark, data_dir, STORE)


def dim_supplier_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the supplier dimension, keeping the latest valid row per exact supplier name."""
    return _load_table(spark, data_dir, SUPPLIER)


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per event to an empty fact table and return the table."""
    return _load_table(spark, data_dir, FACT)


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer rows that a load would write (dry run)."""
    return _preview(spark, data_dir, CUSTOMER)


def preview_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller rows that a load would write (dry run)."""
    return _preview(spark, data_dir, SELLER)


def preview_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product rows that a load would write (dry run)."""
    return _preview(spark, data_dir, PRODUCT)


def preview_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store rows that a load would write (dry run)."""
    return _preview(spark, data_dir, STORE)


def preview_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier rows that a load would write (dry run)."""
    return _preview(spark, data_dir, SUPPLIER)


def preview_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that a load would write (dry run)."""
    return _preview(spark, data_dir, FACT)


def last_event_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full event per customer ID by arrival order, even if a load would reject it."""
    return latest_per_key(
        read_table(spark, data_dir, "sale_events"), ["sale_customer_id"]
    )


def _preview(spark: SparkSession, data_dir: str, table: StarTable) -> DataFrame:
    return build_table_rows(read_table(spark, data_dir, "sale_events"), table).drop(
        "seq"
    )


def _load_table(spark: SparkSession, data_dir: str, table: StarTable) -> DataFrame:
    workspace = Workspace(spark, table.name)
    load_events(
        read_table(spark, data_dir, "sale_events"),
        workspace.star,
        workspace.quarantine,
        Load.new(),
        (table,),
    )
    return workspace.star.read(table)
