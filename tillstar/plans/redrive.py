"""Repair quarantined records and reload them into the star schema, preserving their original arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, left, lit, when

from tillstar.functions.rules import exceeds_length_limit
from tillstar.model import (
    ARRIVAL_ORDER_FIELDS,
    DIMENSIONS,
    EVENT_FIELDS,
    NAME_KEYED_DIMENSIONS,
    PROVENANCE_FIELDS,
    StarTable,
    to_ddl,
)
from tillstar.operators.messages import decode_permissive
from tillstar.operators.star import build_dimension_rows, stacked
from tillstar.plans.loading import load_events, load_messages, stage_and_commit
from tillstar.sinks.loads import Load, StarTarget
from tillstar.sinks.parquet_table import ParquetTable
from tillstar.sinks.quarantine import Quarantine
from tillstar.sources.tables import read_table
from tillstar.workspace import Workspace


def redrive(spark: SparkSession, quarantine: Quarantine, target: StarTarget) -> None:
    """Load repairable records and remove them from the quarantine. Safe to rerun, including after a crash.

    Messages whose only errors are invalid fields are loaded with those fields set to null. Rejected rows have
    oversized strings truncated to their length limits, unless the key itself is null or too long. Repaired rows
    keep their original arrival order, so they never overwrite newer rows.
    """
    _redrive_messages(spark, quarantine, target)
    rejected_df = quarantine.refused_rows.read()
    load = Load.new()
    key_too_long_expr = " OR ".join(
        f"length(rtrim(get_json_object(row_json, '$.{table.key.name}'))) > {table.key.limit}"
        for table in NAME_KEYED_DIMENSIONS
    )
    is_repairable = expr(f"reason = 'too_long' AND ({key_too_long_expr}) IS NOT TRUE")
    if not rejected_df.filter(is_repairable).isEmpty():
        repaired_dfs = {
            table: _truncate_rejected_rows(rejected_df.filter(is_repairable), table)
            for table in DIMENSIONS
        }
        stage_and_commit(
            spark,
            [
                partial(target.stage, table, repaired_dfs[table], load)
                for table in DIMENSIONS
            ],
        )
        quarantine.refused_rows.replace(rejected_df.filter(~is_repairable))


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the retained topic, redrive the quarantine twice (the second is a no-op), and return the star schema."""
    workspace = Workspace(spark, "redrive")
    load_messages(
        read_table(spark, data_dir, "topic_messages"),
        workspace.star,
        workspace.quarantine,
        Load.new(),
    )
    redrive(spark, workspace.quarantine, workspace.star)
    redrive(spark, workspace.quarantine, workspace.star)
    return stacked(workspace.star.read)


def _redrive_messages(
    spark: SparkSession, quarantine: Quarantine, target: StarTarget
) -> None:
    """Redrive via an outbox. To avoid duplicate facts, load events only after removal from the dead-letter table."""
    dead_letters = quarantine.dead_letters
    outbox = ParquetTable(
        spark,
        f"{quarantine.path}/repaired_events",
        to_ddl(PROVENANCE_FIELDS | EVENT_FIELDS),
    )

    def flush_outbox() -> None:
        if (load := outbox.last_load()) and dead_letters.holds(load):
            load_events(outbox.read(), target, quarantine, load)
        outbox.clear()

    flush_outbox()
    folders, load = dead_letters.folders(), Load.new()
    pending_df = dead_letters.read_folders(folders)
    is_repairable = col("reason") == "bad_field"
    if not pending_df.filter(is_repairable).isEmpty():
        outbox.append(
            decode_permissive(
                pending_df.filter(is_repairable).select(*PROVENANCE_FIELDS, "payload")
            ),
            load,
        )
        dead_letters.commit(
            load,
            drop=folders,
            add=[dead_letters.write(pending_df.filter(~is_repairable))],
        )
        flush_outbox()


def _truncate_rejected_rows(rejected_df: DataFrame, table: StarTable) -> DataFrame:
    parsed_df = rejected_df.filter(col("table_name") == table.name).withColumn(
        "row", from_json("row_json", table.schema)
    )
    events_df = parsed_df.select(
        *ARRIVAL_ORDER_FIELDS,
        *(col("row")[column.name].alias(column.field) for column in table.columns),
    )
    truncated_cols = {
        column.field: when(
            exceeds_length_limit(column), left(column.field, lit(column.limit))
        ).otherwise(col(column.field))
        for column in table.limited
    }
    return build_dimension_rows(events_df.withColumns(truncated_cols), table)
