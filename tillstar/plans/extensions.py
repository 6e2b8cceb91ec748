"""Star schema extensions: surrogate keys for stores and suppliers, a date dimension and a denormalized export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from tillstar.functions.numbers import money_sum
from tillstar.model import FACT, ID_DIMENSIONS, NAME_KEYED_DIMENSIONS, StarTable
from tillstar.operators.joins import join_lookup_tables
from tillstar.operators.latest import latest_per_key
from tillstar.operators.ordered import with_running_totals
from tillstar.operators.star import TableReader, build_dimension_rows, build_fact_rows
from tillstar.runtime import run_concurrently, new_work_dir, written
from tillstar.sinks.loads import Load
from tillstar.sinks.parquet_table import ParquetTable
from tillstar.sources.tables import read_stored, read_table


class SurrogateKeyDimension:
    """A dimension that uses a name as its natural key and assigns each name a stable surrogate key."""

    def __init__(self, spark: SparkSession, path: str, dimension: StarTable):
        self._dimension = dimension
        self.name = dimension.key.name
        self.number = self.name.replace("_name", "_key")
        schema = f"{self.number} bigint, {dimension.schema}, seq bigint"
        self.table = ParquetTable(
            spark,
            f"{path}/{dimension.name}",
            schema,
            partial(latest_per_key, keys=[self.name]),
        )

    def upsert(self, events: DataFrame, load: Load) -> None:
        """Upsert the latest accepted row per name. New names get surrogate keys above the current maximum."""
        existing_keys = self.table.read().select(self.name, self.number)
        max_key = existing_keys.agg(coalesce(F.max(self.number), lit(0))).scalar()
        latest_rows = build_dimension_rows(events, self._dimension).join(
            existing_keys, self.name, "left"
        )
        with_offsets = with_running_totals(
            latest_rows, [], [self.name], {"new": col(self.number).isNull().cast("int")}
        )
        with_keys = with_offsets.withColumn(
            self.number, coalesce(self.number, max_key + col("new"))
        )
        self.table.append(with_keys.select(latest_rows.columns), load)


class SurrogateKeySales:
    """A fact table with store and supplier surrogate keys, and the two dimensions they reference."""

    def __init__(self, spark: SparkSession, path: str):
        self.dimensions = [
            SurrogateKeyDimension(spark, path, dimension)
            for dimension in NAME_KEYED_DIMENSIONS
        ]
        schema = f"seq bigint, {FACT.schema}, store_key bigint, supplier_key bigint"
        self.facts = ParquetTable(spark, f"{path}/{FACT.name}", schema)

    def load(self, events: DataFrame, load: Load) -> None:
        """Upsert both dimensions, then append the facts. A name missing from its dimension yields a null key."""
        run_concurrently(
            events.sparkSession,
            [partial(dim.upsert, events, load) for dim in self.dimensions],
        )
        key_lookups = {
            dim.name: dim.table.read().select(dim.name, dim.number)
            for dim in self.dimensions
        }
        self.facts.append(
            join_lookup_tables(build_fact_rows(events, *key_lookups), key_lookups).drop(
                *key_lookups
            ),
            load,
        )

    def read(self) -> DataFrame:
        """Return the facts with the current name and city of their store and supplier."""
        lookups = {
            dim.number: dim.table.read().select(
                dim.number, dim.name, dim.name.replace("_name", "_city")
            )
            for dim in self.dimensions
        }
        return join_lookup_tables(self.facts.read(), lookups)


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per day of every year that has a dated fact, with the daily fact count and revenue."""
    facts_by_date = facts.filter("sale_date IS NOT NULL").groupBy(
        col("sale_date").alias("calendar_date")
    )
    daily_sales = facts_by_date.agg(
        count("*").alias("facts"), money_sum("total_price").alias("revenue")
    )
    years = daily_sales.selectExpr("year(calendar_date) AS year_no").distinct()
    dates_in_year = expr(
        "sequence(make_date(year_no, 1, 1), make_date(year_no, 12, 31))"
    )
    days = years.withColumn("calendar_date", explode(dates_in_year))
    return days.join(daily_sales, "calendar_date", "left").selectExpr(
        "calendar_date",
        "year_no",
        "quarter(calendar_date) AS quarter_no",
        "month(calendar_date) AS month_no",
        "weekofyear(calendar_date) AS iso_week",
        "weekday(calendar_date) + 1 AS weekday_no",
        "coalesce(facts, 0) AS facts",
        "coalesce(revenue, 0) AS revenue",
    )


def denormalize_sales(read: TableReader) -> DataFrame:
    """Join every fact to the current attributes of its customer, product and seller."""
    return join_lookup_tables(
        read(FACT), {dimension.key.name: read(dimension) for dimension in ID_DIMENSIONS}
    )


def fact_with_store_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events as facts with store and supplier surrogate keys, and return them joined to both dimensions."""
    sales = SurrogateKeySales(spark, new_work_dir(spark, "keyed-sales"))
    sales.load(read_table(spark, data_dir, "sale_events"), Load.new())
    return sales.read()


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension for the stored facts."""
    return written(
        build_date_dimension(read_stored(spark, data_dir, FACT)),
        new_work_dir(spark, "calendar"),
    )


def star_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored star schema as a single denormalized table."""
    return written(
        denormalize_sales(partial(read_stored, spark, data_dir)),
        new_work_dir(spark, "flat-export"),
    )
