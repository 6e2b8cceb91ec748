"""Strict load with no quarantine: each table stops independently at its first invalid message."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillstar.functions.rules import refusal
from tillstar.model import STAR_TABLES, StarTable
from tillstar.operators.messages import is_malformed, get_valid_events
from tillstar.operators.star import union_all
from tillstar.plans.loading import (
    with_load_generation,
    materialize_parsed_messages,
    build_table_rows,
    stage_and_commit,
)
from tillstar.sinks.loads import CommitCallback, Load, StarTarget
from tillstar.sources.tables import read_table
from tillstar.workspace import Workspace


def load_until_invalid(
    messages_df: DataFrame, target: StarTarget, load: Load
) -> DataFrame:
    """Load each table with the events that precede its first malformed or rejected message.

    Returns one row per table with its `row_count`, plus `stop_seq` and `reason` (both null if it did not stop).
    """
    with materialize_parsed_messages(
        with_load_generation(messages_df, target, load)
    ) as parsed_df:
        first_failures = parsed_df.agg(
            *(_first_failure(table).alias(table.name) for table in STAR_TABLES)
        ).first()
        events_df = get_valid_events(parsed_df)

        def stage_table(table: StarTable) -> CommitCallback:
            failure = first_failures[table.name]
            accepted_df = (
                events_df.filter(col("seq") < failure.seq) if failure else events_df
            )
            return target.stage(table, build_table_rows(accepted_df, table), load)

        stage_and_commit(
            messages_df.sparkSession,
            [partial(stage_table, table) for table in STAR_TABLES],
        )

    def build_table_report(table: StarTable) -> DataFrame:
        seq, reason = first_failures[table.name] or (None, None)
        return target.count(table).select(
            lit(table.name).alias("table_name"),
            lit(seq).cast("bigint").alias("stop_seq"),
            lit(reason).cast("string").alias("reason"),
            "row_count",
        )

    return union_all(map(build_table_report, STAR_TABLES))


def star_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load of the retained topic into an empty star schema and report where each table stopped."""
    star = Workspace(spark, "strict-load").star
    return load_until_invalid(
        read_table(spark, data_dir, "topic_messages"), star, Load.new()
    )


def _first_failure(table: StarTable) -> Column:
    reason = when(is_malformed(), "malformed")
    if table.keyed:
        reason = reason.when(col("reason").isNull(), refusal(table))
    return F.min(when(reason.isNotNull(), struct("seq", reason.alias("reason"))))
