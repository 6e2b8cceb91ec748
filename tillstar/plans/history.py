"""Dimension history that overwrites would lose: change feeds, SCD Type 2 versions and point-in-time state."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_add,
    explode,
    lead,
    lit,
    struct,
    trunc,
)

from tillstar.functions.dates import utc_date
from tillstar.model import CUSTOMER, PRODUCT, SELLER, StarTable
from tillstar.operators.joins import skew_join
from tillstar.operators.ordered import with_previous_row, with_running_totals
from tillstar.operators.star import (
    get_accepted_rows,
    build_dimension_rows,
    build_fact_rows,
)
from tillstar.runtime import materialized, new_work_dir, written
from tillstar.sources.tables import read_stored, read_table


def build_change_feed(
    events: DataFrame, stored: DataFrame, dimension: StarTable
) -> DataFrame:
    """Return a load's net changes to a dimension: the new row values, `change_type` and `changed_columns`."""
    old_rows = stored.select(
        dimension.key.name, struct(*dimension.attributes).alias("old")
    )
    changed_columns_sql = ", ".join(
        f"if({name} <=> old.{name}, NULL, '{name}')" for name in dimension.attributes
    )
    joined = build_dimension_rows(events, dimension).join(
        old_rows, dimension.key.name, "left"
    )
    return joined.selectExpr(
        *dimension.names,
        "if(old IS NULL, 'insert', 'update') AS change_type",
        f"if(old IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
    ).filter("changed_columns IS DISTINCT FROM ''")


def build_scd2_history(events: DataFrame, dimension: StarTable) -> DataFrame:
    """Collapse each key's consecutive accepted events with identical attributes into one SCD Type 2 version.

    Adds `version_no`, the validity range [`from_seq`, `to_seq`) (open-ended for the current version) and the `events` count.
    """
    key = dimension.key.name
    rows = get_accepted_rows(events, dimension).select(
        key, "seq", struct(*dimension.attributes).alias("attributes")
    )
    max_rows = events.count()
    with_changes = with_previous_row(rows, [key], ["seq"], max_rows).selectExpr(
        key,
        "seq",
        "if(attributes <=> previous.attributes, NULL, attributes) AS opening",
    )
    is_new_version = col("opening").isNotNull()
    increments = {"version_no": is_new_version.cast("int"), "event_no": lit(1)}
    numbered = with_running_totals(with_changes, [key], ["seq"], increments, max_rows)
    # In descending version order, the previous row is the next version, which closes this version's range.
    versions = materialized(
        numbered.filter(is_new_version).withColumn("backwards", -col("version_no"))
    )
    return with_previous_row(versions, [key], ["backwards"]).selectExpr(
        key,
        "opening.*",
        "version_no",
        "seq AS from_seq",
        "previous.seq AS to_seq",
        "coalesce(previous.event_no, event_no_total + 1) - event_no AS events",
    )


def get_prices_as_of_sale_day(
    events: DataFrame, stored_products: DataFrame
) -> DataFrame:
    """Return each event's product list price as of the start of the sale day, and that price's `source_seq`.

    Price updates and sales are aggregated to one row per product and day before the join, so each product's
    window partition is bounded by the number of days, regardless of sales volume.
    """
    sales = build_fact_rows(events).select("seq", "product_id", "sale_date")
    stored_prices = stored_products.selectExpr(
        "product_id",
        "date(NULL) AS sale_date",
        "(bigint(NULL) AS seq, product_price) AS known",
    )
    price_updates = get_accepted_rows(events, PRODUCT, "sent_at").select(
        "product_id", date_add(utc_date("sent_at"), 1), struct("seq", "product_price")
    )
    sale_days = sales.dropna().selectExpr("product_id", "sale_date", "NULL")
    daily_prices = (
        stored_prices.union(price_updates)
        .union(sale_days)
        .groupBy("product_id", "sale_date")
        .agg(F.max("known").alias("known"))
    )
    product_window = Window.partitionBy("product_id").orderBy(
        asc_nulls_first("sale_date")
    )
    price_history = daily_prices.withColumn(
        "known", F.max("known").over(product_window)
    )
    return skew_join(
        sales, price_history, ["product_id", "sale_date"], "left"
    ).selectExpr(
        "seq",
        "product_id",
        "sale_date",
        "known.product_price AS list_price",
        "known.seq AS source_seq",
    )


def build_month_end_snapshots(
    events: DataFrame, stored: DataFrame, dimension: StarTable
) -> DataFrame:
    """Return a snapshot of the dimension at the end of each UTC month in which any event was sent."""
    key = dimension.key.name
    sent_month = trunc(utc_date("sent_at"), "month")
    month_rows = events.select(sent_month.cast("string")).distinct().collect()
    months = lit(sorted(month for (month,) in month_rows)).cast("array<date>")
    changes = get_accepted_rows(events, dimension, "sent_at").unionByName(
        stored, allowMissingColumns=True
    )
    latest_row = F.max(struct("seq", *dimension.attributes)).alias("row")
    key_window = Window.partitionBy(key).orderBy(asc_nulls_first("since"))

    def is_effective(month: Column) -> Column:
        return coalesce(month >= col("since"), lit(True)) & coalesce(
            month < col("until"), lit(True)
        )

    return (
        changes.groupBy(key, sent_month.alias("since"))
        .agg(latest_row)
        .withColumns(
            {
                "until": lead("since").over(key_window),
                "row": F.max("row").over(key_window),
            }
        )
        .withColumn("month_start", explode(F.filter(months, is_effective)))
        .selectExpr(
            "month_start", key, *(f"row.{name}" for name in dimension.attributes)
        )
    )


def product_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inserts and updates that the events make to the stored products, for downstream replicas."""
    feed = build_change_feed(
        read_table(spark, data_dir, "sale_events"),
        read_stored(spark, data_dir, PRODUCT),
        PRODUCT,
    )
    return written(feed, new_work_dir(spark, "product-changes"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every customer with its validity range."""
    history = build_scd2_history(read_table(spark, data_dir, "sale_events"), CUSTOMER)
    return written(history, new_work_dir(spark, "customer-history"))


def product_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its product's list price as of the start of the sale day."""
    return get_prices_as_of_sale_day(
        read_table(spark, data_dir, "sale_events"),
        read_stored(spark, data_dir, PRODUCT),
    )


def seller_month_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end snapshots of the seller dimension, partitioned by month."""
    events = read_table(spark, data_dir, "sale_events")
    stored = read_stored(spark, data_dir, SELLER)
    return written(
        build_month_end_snapshots(events, stored, SELLER),
        new_work_dir(spark, "seller-snapshots"),
        "month_start",
    )
