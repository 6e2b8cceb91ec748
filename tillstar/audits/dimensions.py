"""Audits of how last-write-wins upserts affect the dimension tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    max_by,
    struct,
    when,
)

from tillstar.functions.dates import parsed_date
from tillstar.functions.rules import accepts, exceeds_length_limit
from tillstar.model import DIMENSIONS, ID_DIMENSIONS, NAME_KEYED_DIMENSIONS, StarTable
from tillstar.operators.joins import skew_join
from tillstar.operators.ordered import with_previous_row
from tillstar.operators.star import get_accepted_rows, union_all
from tillstar.runtime import checkpoint_reliably, run_concurrently
from tillstar.sources.tables import read_table


def count_rule_violations(events: DataFrame, dimension: StarTable) -> DataFrame:
    """Return the violation count and first violating seq for each of the dimension's null-key and length rules."""
    rules = [(dimension.key, "null_key", col(dimension.key.field).isNull())]
    rules += [
        (column, "too_long", exceeds_length_limit(column))
        for column in dimension.limited
    ]
    rule_metrics = [
        struct(
            expr(f"'{column.name}' AS column_name"),
            expr(f"'{rule_name}' AS rule_name"),
            count_if(is_violation).alias("violations"),
            F.min(when(is_violation, col("seq"))).alias("first_seq"),
        )
        for column, rule_name, is_violation in rules
    ]
    counts_df = events.filter(~accepts(dimension)).agg(
        array(*rule_metrics).alias("rules")
    )
    return counts_df.selectExpr(f"'{dimension.name}' AS table_name", "inline(rules)")


def overwrites(
    events: DataFrame, dimension: StarTable, max_row_count: int | None = None
) -> DataFrame:
    """Count the upserts that change, null out or populate each attribute of the dimension."""
    lagged_df = with_previous_row(
        get_accepted_rows(events, dimension),
        [dimension.key.name],
        ["seq"],
        max_row_count,
    )
    metrics_sql = ", ".join(
        f"""('{name}' AS column_name, count(*) AS overwrites,
             count_if({name} != previous.{name}) AS changed,
             count_if({name} IS NULL AND previous.{name} IS NOT NULL) AS erased,
             count_if({name} IS NOT NULL AND previous.{name} IS NULL) AS filled)"""
        for name in dimension.attributes
    )
    counts_df = lagged_df.filter("previous IS NOT NULL").selectExpr(
        f"array({metrics_sql}) AS columns"
    )
    return counts_df.selectExpr(f"'{dimension.name}' AS table_name", "inline(columns)")


def find_name_collisions(events: DataFrame) -> DataFrame:
    """Return the locations of each store or supplier name that appears in more than one city or country."""
    prefixes = {
        table.name: table.key.name.removesuffix("_name")
        for table in NAME_KEYED_DIMENSIONS
    }
    stack_args = ", ".join(
        f"'{table}', {prefix}_name, {prefix}_city, {prefix}_country"
        for table, prefix in prefixes.items()
    )
    unpivoted_df = events.selectExpr(
        f"stack({len(prefixes)}, {stack_args}) AS (table_name, entity_name, city, country)",
        "seq",
    )
    keys = ["table_name", "entity_name"]
    agg_exprs = [count("*").alias("events"), F.max("seq").alias("last_seq")]
    locations_df = checkpoint_reliably(
        unpivoted_df.dropna().groupBy(*keys, "city", "country").agg(*agg_exprs)
    )
    return skew_join(
        locations_df,
        locations_df.groupBy(*keys).count().filter("count > 1"),
        keys,
        "left_semi",
    )


def find_stale_updates(events: DataFrame, dimension: StarTable) -> DataFrame:
    """Return the keys whose latest event by seq has an earlier sale date than another event for the same key."""
    dated_df = get_accepted_rows(events, dimension, "sale_date").withColumn(
        "day", parsed_date("sale_date")
    )
    latest_df = dated_df.groupBy(col(dimension.key.name).alias("entity_id")).agg(
        F.max("seq").alias("winner_seq"),
        max_by("day", "seq").alias("winner_date"),
        F.max(struct("day", "seq")).alias("latest"),
    )
    return latest_df.filter("winner_date < latest.day").selectExpr(
        f"'{dimension.name}' AS table_name",
        "entity_id",
        "winner_seq",
        "winner_date",
        "latest.day AS latest_date",
        "latest.seq AS latest_seq",
    )


def target_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that would violate each star schema constraint, before anything is written."""
    events = read_table(spark, data_dir, "sale_events")
    return union_all(
        count_rule_violations(events, dimension) for dimension in DIMENSIONS
    )


def dimension_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that change, null out or populate each attribute of every dimension."""
    events = read_table(spark, data_dir, "sale_events")
    row_count = events.count()
    return union_all(
        run_concurrently(
            spark,
            [
                partial(overwrites, events, dimension, row_count)
                for dimension in DIMENSIONS
            ],
        )
    )


def namesake_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores and suppliers in different locations that are merged because they are keyed by name alone."""
    return find_name_collisions(read_table(spark, data_dir, "sale_events"))


def stale_dimension_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and seller rows overwritten by a late-arriving event for an older sale."""
    events = read_table(spark, data_dir, "sale_events")
    return union_all(
        find_stale_updates(events, dimension) for dimension in ID_DIMENSIONS
    )
