"""Incremental maintenance of large tables: monthly fact partitions, a daily summary and event log compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc, when

from tillstar.functions.numbers import money_sum, unit_sum
from tillstar.model import DIMENSIONS, FACT
from tillstar.operators.star import get_accepted_rows, build_fact_rows, union_all
from tillstar.runtime import materialized, new_work_dir, written
from tillstar.sinks.loads import Load
from tillstar.sinks.parquet_table import ParquetTable
from tillstar.sources.tables import read_stored, read_table

UNDATED_PARTITION = "undated"
LATEST_FLAG_COLUMNS = {
    dimension.name: dimension.name.replace("dim_", "wins_") for dimension in DIMENSIONS
}
_MONTH_PARTITION_EXPR = (
    f"coalesce(string(trunc(sale_date, 'month')), '{UNDATED_PARTITION}')"
)


class MonthlyFacts:
    """Fact table partitioned by the first day of the sale month, with a separate partition for null dates."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = ParquetTable(spark, path, FACT.schema)

    def folders(self) -> dict[str, str]:
        """Return the current partition folder for each month."""
        return {folder.rpartition("=")[2]: folder for folder in self._table.folders()}

    def read(self, months: list[str] | None = None) -> DataFrame:
        """Read all facts, or prune the scan to the partitions for `months` if given."""
        selected_folders = [
            folder
            for month, folder in self.folders().items()
            if months is None or month in months
        ]
        return self._table.read_folders(selected_folders)

    def add(self, facts_df: DataFrame, load: Load) -> None:
        """Add facts by rewriting only the affected month partitions, in evenly sized files."""
        if self._table.holds(load):
            return
        months = [
            month
            for (month,) in facts_df.selectExpr(_MONTH_PARTITION_EXPR)
            .distinct()
            .collect()
        ]
        merged_df = (
            self.read(months)
            .unionByName(facts_df.select(FACT.names))
            .selectExpr("*", f"{_MONTH_PARTITION_EXPR} AS month")
        )
        root = self._table.write(merged_df.hint("rebalance", "month"), "month")
        replaced_folders = [
            folder for month, folder in self.folders().items() if month in months
        ]
        self._table.commit(
            load,
            add=[f"{root}/month={month}" for month in months],
            drop=replaced_folders,
        )


class DailySummary:
    """Fact count, units and revenue per day and product. Merges are incremental and read only the new facts."""

    def __init__(self, spark: SparkSession, path: str):
        metrics_ddl = "facts bigint, units bigint, revenue decimal(22,2), first_merge bigint, last_merge bigint"
        self._table = ParquetTable(
            spark,
            path,
            f"sale_date date, product_id bigint, {metrics_ddl}",
            _aggregate_daily_totals,
        )

    def merge(self, facts_df: DataFrame, merge_no: int) -> None:
        """Merge facts into the summary. `merge_no` must increase, and reusing a number is a no-op."""
        metrics_df = facts_df.selectExpr(
            "sale_date",
            "product_id",
            "1L AS facts",
            "quantity AS units",
            "total_price AS revenue",
            f"{merge_no}L AS first_merge",
            f"{merge_no}L AS last_merge",
        )
        self._table.append(_aggregate_daily_totals(metrics_df), Load("merge", merge_no))

    def compact(self) -> None:
        """Compact the partial aggregates on disk to avoid aggregating them on read."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the summary with a `change_type` column showing how the latest merge affected each row."""
        last_merge_no = self._table.last_batch("merge")
        change_type = when(col("first_merge") == last_merge_no, "inserted").when(
            col("last_merge") == last_merge_no, "updated"
        )
        return (
            self._table.read()
            .withColumn("change_type", change_type.otherwise("kept"))
            .drop("first_merge", "last_merge")
        )


def compact_events(events_df: DataFrame) -> DataFrame:
    """Keep the latest valid full event per dimension key, flagged by dimension. These can rebuild all five dimensions."""
    latest_df = union_all(
        get_accepted_rows(events_df, dimension)
        .groupBy(dimension.key.name)
        .agg(F.max("seq").alias("seq"))
        .selectExpr("seq", f"'{dimension.name}' AS table_name")
        for dimension in DIMENSIONS
    )
    flags = [
        expr(f"any(table_name = '{table}') AS {flag}")
        for table, flag in LATEST_FLAG_COLUMNS.items()
    ]
    # Materialize the flags so Spark knows their size and, if small, can broadcast them instead of shuffling wide events.
    return events_df.join(materialized(latest_df.groupBy("seq").agg(*flags)), "seq")


def fact_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the stored facts by month, add the events' facts, and reconcile each month against both inputs."""
    stored_df = read_stored(spark, data_dir, FACT)
    new_df = build_fact_rows(read_table(spark, data_dir, "sale_events"))
    table = MonthlyFacts(spark, new_work_dir(spark, "monthly-facts"))
    table.add(stored_df, Load("stored"))
    table.add(new_df, Load("events"))
    table.add(new_df, Load("events"))
    inputs_df = stored_df.selectExpr("sale_date", "'stored'", "NULL").union(
        new_df.selectExpr("sale_date", "'added'", "NULL")
    )
    combined_df = (
        table.read()
        .selectExpr("sale_date", "'table' AS origin", "total_price")
        .union(inputs_df)
    )
    return combined_df.groupBy(trunc("sale_date", "month").alias("month_start")).agg(
        expr("count_if(origin = 'stored') AS stored_rows"),
        expr("count_if(origin = 'added') AS added_rows"),
        expr("count_if(origin = 'table') AS row_count"),
        money_sum("total_price").alias("revenue"),
    )


def daily_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored facts, merge in the events, retry that merge (a no-op), and return the summary."""
    summary = DailySummary(spark, new_work_dir(spark, "daily-summary"))
    new_df = build_fact_rows(read_table(spark, data_dir, "sale_events"))
    summary.merge(read_stored(spark, data_dir, FACT), 1)
    summary.merge(new_df, 2)
    summary.merge(new_df, 2)
    summary.compact()
    return summary.read()


def event_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted event log and return flags showing the dimensions for which each event is the latest."""
    compacted_df = written(
        compact_events(read_table(spark, data_dir, "sale_events")),
        new_work_dir(spark, "compacted-events"),
    )
    return compacted_df.select("seq", *LATEST_FLAG_COLUMNS.values())


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_date", "product_id").agg(
        F.sum("facts").alias("facts"),
        unit_sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        F.min("first_merge").alias("first_merge"),
        F.max("last_merge").alias("last_merge"),
    )
