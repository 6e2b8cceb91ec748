"""Readers for the input tables in a data directory, each stored as `<name>.parquet` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.model import (
    CUSTOMER,
    EVENT_SCHEMA,
    FACT,
    MESSAGE_SCHEMA,
    PRODUCT,
    RAW_SCHEMA,
    SELLER,
    STORE,
    SUPPLIER,
    StarTable,
)
from tillstar.sources.topic import read_parquet_stream

# Maps each star schema table to the input table holding its previously loaded rows.
STORED_TABLE_NAMES = {
    CUSTOMER.name: "stored_customers",
    SELLER.name: "stored_sellers",
    PRODUCT.name: "stored_products",
    STORE.name: "stored_stores",
    SUPPLIER.name: "stored_suppliers",
    FACT.name: "stored_facts",
}
SCHEMAS = {
    "sale_events": EVENT_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "drifted_messages": MESSAGE_SCHEMA,
    "partitioned_messages": "message_id bigint, partition_no bigint, offset_no bigint, appended_at timestamp, "
    "payload binary, headers array<struct<key: string, value: binary>>",
    "load_commits": "commit_id bigint, batch_no bigint, table_name string, partition_no bigint, next_offset bigint, "
    "committed_at timestamp",
    "raw_rows": RAW_SCHEMA,
    "csv_files": "file_path string, modified_at timestamp, file_text string",
    **{
        STORED_TABLE_NAMES[table.name]: table.schema
        for table in (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER, FACT)
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stored(spark: SparkSession, data_dir: str, table: StarTable) -> DataFrame:
    """Read the previously loaded rows of a star schema table."""
    return read_table(spark, data_dir, STORED_TABLE_NAMES[table.name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table in place as a stream, from the beginning."""
    # The file stream source accepts a directory or a glob but not a single file, so pass the name as a glob.
    return read_parquet_stream(spark, f"{data_dir}/{name}.{{parquet}}", SCHEMAS[name])
