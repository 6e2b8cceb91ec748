"""Schema drift and load reconciliation audits for topic messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillstar.functions.rules import accepts
from tillstar.model import EVENT_FIELDS, STAR_TABLES, StarTable
from tillstar.operators.labels import pad_with_labels
from tillstar.operators.messages import (
    parse_messages,
    is_malformed,
    extract_top_level_entries,
)
from tillstar.runtime import checkpoint_reliably, repartition_if_small
from tillstar.sources.tables import read_table


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count the JSON objects in which each expected or observed top-level key is present, null or absent."""
    # Append a null-key entry to each object so that objects can be counted in the same pass.
    entries = extract_top_level_entries(messages).selectExpr(
        "seq", "inline(array_append(map_entries(entries), NULL))"
    )
    keys = entries.selectExpr("seq", "key AS key_name", "value IS NULL AS is_null")
    key_counts = checkpoint_reliably(
        pad_with_labels(keys, "key_name", EVENT_FIELDS)
        .groupBy("key_name")
        .agg(
            count("seq").alias("present"),
            count_if("is_null").alias("null_values"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    object_count = key_counts.agg(
        F.expr("sum(if(key_name IS NULL, present, 0))")
    ).scalar()
    return key_counts.filter("key_name IS NOT NULL").select(
        "key_name",
        col("key_name").isin(list(EVENT_FIELDS)).alias("expected"),
        "present",
        "null_values",
        (object_count - col("present")).alias("absent"),
        "first_seq",
        "last_seq",
    )


def reconcile(messages: DataFrame) -> DataFrame:
    """Count the messages a load skips, quarantines, rejects, overwrites and keeps for each star schema table."""

    def classify_message(table: StarTable) -> Column:
        outcome = when(is_malformed(), "malformed").when(
            col("reason").isNotNull(), "empty"
        )
        key = lit(None).cast("string")
        if table.keyed:
            outcome = outcome.when(~accepts(table), "refused")
            key = col(table.key.field).cast("string")
        return struct(
            lit(table.name).alias("table_name"),
            outcome.alias("outcome"),
            key.alias("key"),
        )

    outcomes = parse_messages(messages).select(
        inline(array(*map(classify_message, STAR_TABLES)))
    )
    counts = outcomes.groupBy("table_name", "outcome", "key").count()
    counts = counts.withColumn(
        "kept", F.expr("CASE WHEN outcome IS NULL THEN if(key IS NULL, count, 1) END")
    )
    metrics = {
        "messages": "count",
        "empty_messages": "if(outcome = 'empty', count, 0)",
        "malformed_messages": "if(outcome = 'malformed', count, 0)",
        "refused": "if(outcome = 'refused', count, 0)",
        "superseded": "count - kept",
        "kept": "kept",
    }
    by_table = pad_with_labels(
        counts, "table_name", [table.name for table in STAR_TABLES]
    ).groupBy("table_name")
    return by_table.agg(
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in metrics.items()
        )
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON keys that producers add or omit, since decoding with a fixed schema hides both."""
    return detect_schema_drift(
        repartition_if_small(read_table(spark, data_dir, "topic_messages"))
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all retained topic messages by load outcome for each star schema table."""
    return reconcile(
        repartition_if_small(read_table(spark, data_dir, "topic_messages"))
    )
