"""Steps for loading one batch of events or messages into the star schema, shared by batch and streaming jobs."""

from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillstar.model import EVENT_FIELDS, PROVENANCE_FIELDS, STAR_TABLES, StarTable
from tillstar.operators.messages import parse_messages, get_valid_events
from tillstar.operators.star import (
    build_dimension_rows,
    build_fact_rows,
    existing_columns,
    refused_rows,
)
from tillstar.runtime import cached, run_concurrently, repartition_if_small
from tillstar.sinks.loads import CommitCallback, Load, StarTarget, with_arrival_order
from tillstar.sinks.quarantine import Quarantine
from tillstar.sources.tables import read_stored

STORED_LOAD = Load("stored")
UNUSED_FIELDS = sorted(
    EVENT_FIELDS.keys()
    - {column.field for table in STAR_TABLES for column in table.columns}
)


def build_table_rows(events: DataFrame, table: StarTable) -> DataFrame:
    """Build the rows of a dimension or fact table from the events."""
    return (
        build_dimension_rows(events, table)
        if table.keyed
        else build_fact_rows(events, table=table)
    )


def with_load_generation(df: DataFrame, target: StarTarget, load: Load) -> DataFrame:
    """Add the writer's `generation` so its rows sort after those of all earlier writers, regardless of `seq`."""
    return df.withColumn("generation", lit(target.generation(load.writer)))


def with_backfill_generation(df: DataFrame) -> DataFrame:
    """Add a null `generation` so the rows sort before those of any event or message load."""
    return df.selectExpr("*", "int(NULL) AS generation")


def stage_and_commit(
    spark: SparkSession, staging_tasks: Iterable[Callable[[], CommitCallback]]
) -> None:
    """Stage the writes concurrently, then commit them in the given order."""
    for commit in run_concurrently(spark, staging_tasks):
        commit()


def load_events(
    events: DataFrame,
    target: StarTarget,
    quarantine: Quarantine,
    load: Load,
    tables: tuple[StarTable, ...] = STAR_TABLES,
) -> None:
    """Upsert the dimensions, append the facts and quarantine rejected rows.

    Facts are committed last, so readers never see a fact before its dimension rows. A failed load
    is safe to retry: tables that have already committed it are skipped.
    """
    stage_and_commit(
        events.sparkSession,
        _build_staging_tasks(
            with_arrival_order(events, target), target, quarantine, load, tables
        ),
    )


def load_messages(
    messages: DataFrame,
    target: StarTarget,
    quarantine: Quarantine,
    load: Load,
    tables: tuple[StarTable, ...] = STAR_TABLES,
) -> None:
    """Parse the messages once, load the valid events, and write invalid messages to the dead-letter table."""
    with materialize_parsed_messages(with_arrival_order(messages, target)) as parsed:
        stage_dead_letters = partial(
            quarantine.dead_letters.stage, dead_letters(parsed), load
        )
        staging_tasks = _build_staging_tasks(
            get_valid_events(parsed), target, quarantine, load, tables
        )
        stage_and_commit(messages.sparkSession, [stage_dead_letters, *staging_tasks])


def materialize_parsed_messages(
    messages: DataFrame,
) -> AbstractContextManager[DataFrame]:
    """Parse and cache the messages for reuse across writes, dropping unused fields and the payloads of valid messages."""
    parsed = parse_messages(repartition_if_small(messages)).drop(*UNUSED_FIELDS)
    return cached(
        parsed.withColumn("payload", expr("if(reason IS NULL, NULL, payload)"))
    )


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payload and rejection reason."""
    invalid = parsed.filter("reason IS NOT NULL")
    return invalid.select(
        *existing_columns(parsed, PROVENANCE_FIELDS),
        "sent_at",
        "payload",
        "reason",
        "field_name"
    )


def load_stored(
    spark: SparkSession,
    data_dir: str,
    target: StarTarget,
    tables: tuple[StarTable, ...] = STAR_TABLES,
) -> None:
    """Seed the target with rows stored by earlier loads. These rows have a null `seq`, so any event supersedes them."""

    def stage_table(table: StarTable) -> CommitCallback:
        rows = read_stored(spark, data_dir, table).selectExpr(
            "*", "bigint(NULL) AS seq"
        )
        return target.stage(table, with_backfill_generation(rows), STORED_LOAD)

    target.create()
    stage_and_commit(spark, [partial(stage_table, table) for table in tables])


def _build_staging_tasks(
    events: DataFrame,
    target: StarTarget,
    quarantine: Quarantine,
    load: Load,
    tables: tuple[StarTable, ...],
) -> list[Callable[[], CommitCallback]]:
    dimensions = [table for table in tables if table.keyed]

    def stage_rejected_rows() -> CommitCallback:
        return quarantine.refused_rows.stage(refused_rows(events, dimensions), load)

    def stage_table(table: StarTable) -> CommitCallback:
        return target.stage(table, build_table_rows(events, table), load)

    tasks_facts_last = [
        partial(stage_table, table)
        for table in sorted(tables, key=lambda table: not table.keyed)
    ]
    return [stage_rejected_rows, *tasks_facts_last] if dimensions else tasks_facts_last
