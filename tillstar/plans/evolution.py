"""Star schema evolution for new fields sent by producers. New keys are never dropped and never cause a sale to be rejected.

A new key with a plain lower-case name becomes a column of the dimension matching its prefix, such as `store_`,
or of the fact table if none matches. All other keys, such as `couponCode` or the misspelled `Store_City`, and keys
beyond the column limit, are stored on the fact row in `other_fields`, a JSON object. The evolved schema is persisted
with each table, so later reads, loads and compactions preserve the columns.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    from_json,
    inline,
    lit,
    map_filter,
    nullif,
    regexp_replace,
    to_json,
)

from tillstar.functions.costly import prevent_filter_pushdown
from tillstar.model import (
    DIMENSIONS,
    EVENT_FIELDS,
    FACT,
    PROVENANCE_FIELDS,
    STAR_TABLES,
    StarColumn,
    StarTable,
)
from tillstar.operators.messages import parse_messages, json_entries
from tillstar.operators.star import union_all
from tillstar.plans.loading import with_load_generation, load_messages, load_stored
from tillstar.runtime import cached, run_concurrently, repartition_if_small
from tillstar.sinks.loads import Load
from tillstar.sinks.parquet_star import ParquetStar, get_storage_schema
from tillstar.sinks.quarantine import Quarantine
from tillstar.sources.tables import read_table
from tillstar.streaming.deliveries import Deliveries
from tillstar.streaming.runner import BatchWriter, TableStream
from tillstar.workspace import Workspace

OTHER_FIELDS = "other_fields"
# Maximum number of keys promoted to columns, most frequent first. Bounds schema growth when data values are used as keys.
MAX_COLUMNS = 200
# Each type can represent all values of the preceding types without loss.
TYPE_WIDENING_ORDER = ["bigint", "decimal(38,18)", "string"]
_COLUMN_NAME_PATTERN = r"^[a-z][a-z0-9_]{0,62}\z"
_RESERVED_NAMES = {
    *EVENT_FIELDS,
    *PROVENANCE_FIELDS,
    OTHER_FIELDS,
    *(name for table in STAR_TABLES for name in table.names),
}


def get_added_columns(star: ParquetStar) -> dict[str, str]:
    """Return the names and types of the columns added by schema evolution."""
    return {
        name: dtype
        for table in STAR_TABLES
        for name, dtype in star.read(table).dtypes
        if name not in _RESERVED_NAMES
    }


def evolve_and_backfill(
    star: ParquetStar, messages: DataFrame, max_columns: int = MAX_COLUMNS
) -> None:
    """Add columns for unknown keys in retained, previously loaded messages and backfill the matching rows.

    Rows of the current generation are matched to their messages by `seq`, so no row is added, dropped or otherwise
    modified, and the operation is idempotent. Dimensions without new columns are not rewritten.
    """

    def backfill(
        table: StarTable, evolved_table: StarTable, expanded: DataFrame
    ) -> None:
        added_columns = evolved_table.columns[len(table.columns) :]
        values = expanded.select(
            "seq", *(column.field for column in added_columns)
        ).dropDuplicates(["seq"])
        rows = star.table(evolved_table).read()
        can_backfill = (
            col("generation").eqNullSafe(star.generation()) & col("seq").isNotNull()
        )
        joined = rows.filter(can_backfill).join(values, "seq", "left")
        backfilled = joined.withColumns(
            {
                column.name: coalesce(column.name, column.field)
                for column in added_columns
            }
        )
        star.table(evolved_table).replace(
            rows.filter(~can_backfill).union(backfilled.select(rows.columns))
        )

    with cached(_extract_unknown_entries(messages)) as unknown_entries:
        columns = _evolve_schema(star, unknown_entries, max_columns)
        expanded = _expand_entries(unknown_entries, columns)
        table_pairs = zip(STAR_TABLES, _extend_tables(columns))
        run_concurrently(
            messages.sparkSession,
            [
                partial(backfill, *pair, expanded)
                for pair in table_pairs
                if pair[0] != pair[1]
            ],
        )


def make_evolving_loader(
    star: ParquetStar, quarantine: Quarantine, max_columns: int = MAX_COLUMNS
) -> BatchWriter:
    """Return a batch writer that evolves the star schema to fit each batch of messages before loading it."""

    def write_batch(messages: DataFrame, load: Load) -> None:
        columns = _evolve_schema(star, _extract_unknown_entries(messages), max_columns)
        entries = with_load_generation(
            repartition_if_small(messages), star, load
        ).withColumn("entries", _unknown_entries())
        load_messages(
            _expand_entries(entries, columns),
            star,
            quarantine,
            load,
            _extend_tables(columns),
        )

    return write_batch


def describe_star_schema(star: ParquetStar) -> DataFrame:
    """Return the type and non-null count of every star schema column and every key in `other_fields`."""

    def describe_columns(table: StarTable) -> DataFrame:
        rows = star.read(table)
        stats_sql = ", ".join(
            f"""('{table.name}' AS table_name, '{name}' AS column_name, '{dtype}' AS column_type,
                 {name not in table.names} AS added, count(`{name}`) AS filled_rows, count(*) AS row_count)"""
            for name, dtype in rows.dtypes
        )
        return rows.selectExpr(f"array({stats_sql}) AS columns")

    column_stats = union_all(map(describe_columns, STAR_TABLES)).select(
        inline("columns")
    )
    facts = star.read(FACT)
    if OTHER_FIELDS not in facts.columns:
        return column_stats
    entries_by_key = facts.select(
        explode(from_json(OTHER_FIELDS, "map<string, string>"))
    ).groupBy("key")
    column_name = concat(lit(f"{OTHER_FIELDS}:"), "key")
    row_count = facts.agg(count("*")).scalar()
    key_counts = entries_by_key.agg(count("value").alias("filled"))
    return column_stats.union(
        key_counts.select(
            lit(FACT.name), column_name, lit("json"), lit(True), "filled", row_count
        )
    )


def star_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into the stored star schema, add and backfill the producers' new fields, and describe the schema."""
    workspace = Workspace(spark, "schema-evolution")
    messages = read_table(spark, data_dir, "topic_messages")
    load_stored(spark, data_dir, workspace.star)
    load_messages(messages, workspace.star, workspace.quarantine, Load.new())
    evolve_and_backfill(workspace.star, messages)
    return describe_star_schema(workspace.star)


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a topic with schema drift (new fields and changing types) and describe the resulting star schema."""
    workspace = Workspace(spark, "stream-evolution")
    deliveries = Deliveries(
        read_table(spark, data_dir, "drifted_messages"),
        workspace.path("topic"),
        2,
        in_order=True,
    )
    writer = make_evolving_loader(workspace.star, workspace.quarantine)
    return deliveries.run(
        TableStream(
            deliveries.topic.stream(),
            writer,
            workspace.path("load"),
            lambda: describe_star_schema(workspace.star),
        )
    )


def _unknown_entries() -> Column:
    return prevent_filter_pushdown(
        map_filter(json_entries(), lambda key, _: ~key.isin(list(EVENT_FIELDS)))
    )


def _extract_unknown_entries(messages: DataFrame) -> DataFrame:
    """Return `seq` and the `entries` outside the event schema for each valid message that has any."""
    valid_messages = parse_messages(repartition_if_small(messages)).filter(
        "reason IS NULL"
    )
    return valid_messages.select("seq", _unknown_entries().alias("entries")).filter(
        "size(entries) > 0"
    )


def _evolve_schema(
    star: ParquetStar, unknown_entries: DataFrame, max_columns: int
) -> dict[str, str]:
    """Add columns and widen types to fit the entries, and return all columns added so far."""
    existing = get_added_columns(star)
    key_types = unknown_entries.select(explode("entries")).selectExpr(
        "key", "schema_of_variant(value) AS spelling"
    )
    candidates = key_types.filter(
        col("key").rlike(_COLUMN_NAME_PATTERN) & ~col("key").isin(_RESERVED_NAMES)
    ).filter("spelling != 'VOID'")
    precision, scale = (
        rf"try_cast(regexp_extract(spelling, r'^DECIMAL\((\d+),(\d+)', {n}) AS int)"
        for n in (1, 2)
    )
    type_rank_sql = f"CASE WHEN spelling = 'BIGINT' THEN 0 WHEN {scale} <= 18 AND {precision} - {scale} <= 20 THEN 1 ELSE 2 END"
    key_stats = candidates.groupBy("key").agg(
        F.max(expr(type_rank_sql)), count("*").alias("messages")
    )
    columns = dict(existing)
    ranked_keys = key_stats.orderBy(
        ~col("key").isin(list(existing)), desc("messages"), "key"
    )
    for key, type_rank, _ in ranked_keys.take(len(existing) + max_columns):
        if key in columns or len(columns) < max_columns:
            columns[key] = TYPE_WIDENING_ORDER[
                max(
                    type_rank,
                    TYPE_WIDENING_ORDER.index(columns.get(key, TYPE_WIDENING_ORDER[0])),
                )
            ]
    for evolved_table in _extend_tables(columns):
        table = star.table(evolved_table)
        widened_columns = [
            name
            for name in evolved_table.names
            if name in existing and existing[name] != columns[name]
        ]
        casts = {
            name: _widen_column(name, existing[name], columns[name])
            for name in widened_columns
        }
        table.evolve(
            get_storage_schema(evolved_table),
            table.read().withColumns(casts) if casts else None,
        )
    return columns


def _widen_column(name: str, source_type: str, target_type: str) -> Column:
    if source_type.startswith("decimal"):
        return regexp_replace(col(name).cast("string"), r"\.?0+\z", "")
    return col(name).cast(target_type)


def _extend_tables(columns: dict[str, str]) -> tuple[StarTable, ...]:
    def get_extra_columns(table: StarTable) -> tuple[StarColumn, ...]:
        dtypes = [*sorted(columns.items()), (OTHER_FIELDS, "string")]
        return tuple(
            StarColumn(name, dtype, _internal_field_name(name))
            for name, dtype in dtypes
            if _target_table_name(name) == table.name
        )

    return tuple(
        replace(table, columns=table.columns + get_extra_columns(table))
        for table in STAR_TABLES
    )


def _expand_entries(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace `entries` with one field per added column and one JSON field for all remaining keys."""
    other_entries = map_filter("entries", lambda key, _: ~key.isin(list(columns)))
    values = {
        _internal_field_name(name): expr(f"try_cast(entries['{name}'] AS {dtype})")
        for name, dtype in columns.items()
    }
    return df.withColumns(
        values
        | {
            _internal_field_name(OTHER_FIELDS): nullif(
                to_json(other_entries), lit("{}")
            )
        }
    ).drop("entries")


def _internal_field_name(column: str) -> str:
    """Return the event field name for an added column, prefixed to avoid collisions with `reason` or `payload`."""
    return f"_sent_{column}"


def _target_table_name(column: str) -> str:
    dimension = f"dim_{column.partition('_')[0]}"
    return dimension if dimension in {table.name for table in DIMENSIONS} else FACT.name
