"""Sales rankings, totals and trends.

Facts are aggregated before dimension joins wherever the report allows it. Windows either run over days or
months, which bounds their partition size, or use the distributed operators in `tillstar.operators.ordered`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    grouping_id,
    lit,
    row_number,
    struct,
    trunc,
    unix_date,
)

from tillstar.functions.dates import month_index
from tillstar.functions.numbers import money_sum, unit_sum
from tillstar.model import (
    CUSTOMER,
    FACT,
    NAME_KEYED_DIMENSIONS,
    PRODUCT,
    SELLER,
    StarTable,
)
from tillstar.operators.joins import skew_join, join_lookup_tables
from tillstar.operators.ordered import with_running_totals
from tillstar.operators.star import build_dimension_rows, union_all
from tillstar.runtime import checkpoint_reliably
from tillstar.sources.tables import read_stored, read_table


def get_top_products(
    facts: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category. Unknown products fall in the null category."""
    sales = (
        facts.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(_total_units(), _total_revenue())
    )
    enriched = sales.join(
        products.select("product_id", "product_name", "product_category"),
        "product_id",
        "left",
    )
    rank = row_number().over(
        Window.partitionBy("product_category").orderBy(desc("revenue"), "product_id")
    )
    ranked = enriched.select(
        "product_category",
        rank.alias("place"),
        "product_id",
        "product_name",
        "units",
        "revenue",
    )
    return ranked.filter(col("place") <= top_n)


def classify_products_abc(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue, highest first, and assign ABC classes by cumulative revenue share.

    Products are class A until `a_percent` of total revenue is reached, then B until `b_percent`, then C.
    """
    sales = (
        facts.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(_total_revenue())
        .filter("revenue > 0")
    )
    metrics = {"place": lit(1), "running": col("revenue")}
    ranked = with_running_totals(
        sales.withColumn("falling", -col("revenue")),
        [],
        ["falling", "product_id"],
        metrics,
    )
    preceding = "cast(running - revenue AS decimal(32,2))"
    total = "cast(running_total AS decimal(32,2))"
    return ranked.selectExpr(
        "product_id",
        "revenue",
        "place",
        "cast(running AS decimal(32,2)) AS running_revenue",
        f"""CASE WHEN {preceding} * 100 < {total} * {a_percent} THEN 'A'
                 WHEN {preceding} * 100 < {total} * {b_percent} THEN 'B' ELSE 'C' END AS revenue_class""",
    )


def summarize_customer_value(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return purchase counts, spend, and first and last purchase dates for every customer in either input."""
    by_customer = facts.filter("customer_id IS NOT NULL").groupBy("customer_id")
    metrics = by_customer.agg(
        _fact_count(),
        count_distinct("product_id").alias("products"),
        _total_revenue(),
        expr("try_divide(double(sum(total_price)), count(total_price)) AS mean_price"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    attributes = customers.select(
        "customer_id", "customer_country", "customer_pet_type"
    )
    return attributes.join(metrics, "customer_id", "full").fillna(
        0, ["facts", "products", "revenue"]
    )


def rank_sellers(facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each seller's revenue, with its rank and share within the seller's country. Ties share a rank."""
    sales = facts.groupBy("seller_id").agg(_fact_count(), _total_revenue())
    df = checkpoint_reliably(
        sellers.select("seller_id", "seller_country")
        .join(sales, "seller_id", "left")
        .fillna(0)
    )
    tiers = (
        df.groupBy("seller_country", "revenue")
        .count()
        .withColumn("falling", -col("revenue"))
    )
    metrics = {
        "reached": col("count"),
        "earned": expr("cast(revenue * count AS decimal(28,2))"),
    }
    join_key = struct("seller_country", "revenue").alias("tier")
    tier_ranks = with_running_totals(
        tiers, ["seller_country"], ["falling"], metrics
    ).select(
        join_key,
        expr("reached - count + 1 AS country_rank"),
        expr("try_divide(double(revenue), double(earned_total)) AS country_share"),
    )
    return skew_join(df.select("*", join_key), tier_ranks, ["tier"]).drop("tier")


def aggregate_sales_by_name(events: DataFrame, dimension: StarTable) -> DataFrame:
    """Aggregate events by store or supplier name, and attach each one's latest city and country."""
    key_col = dimension.key.name
    prefix = key_col.removesuffix("_name")
    locations = build_dimension_rows(events, dimension).selectExpr(
        f"'{dimension.name}' AS table_name",
        f"{key_col} AS entity_name",
        f"{prefix}_city AS city",
        f"{prefix}_country AS country",
    )
    totals = events.groupBy(col(key_col).alias("entity_name")).agg(
        count("*").alias("events"),
        count_distinct("sale_customer_id").alias("customers"),
        count_distinct("sale_product_id").alias("products"),
        money_sum("sale_total_price").alias("revenue"),
    )
    return locations.join(totals, "entity_name").select(
        *locations.columns, *totals.columns[1:]
    )


def compute_monthly_trend(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return monthly sales per category, with prior-month, same-month-last-year and year-to-date revenue."""
    month = trunc("sale_date", "month").alias("month_start")
    sales = (
        facts.filter("sale_date IS NOT NULL")
        .groupBy("product_id", month)
        .agg(_fact_count(), _total_revenue())
    )
    monthly = (
        sales.join(
            products.select("product_id", "product_category"), "product_id", "left"
        )
        .groupBy("product_category", "month_start")
        .agg(F.sum("facts").alias("facts"), money_sum("revenue").alias("revenue"))
    )
    category_window = Window.partitionBy("product_category").orderBy(
        month_index("month_start")
    )
    ytd_window = Window.partitionBy("product_category", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly.select(
        "*",
        F.max("revenue")
        .over(category_window.rangeBetween(-1, -1))
        .alias("prior_month_revenue"),
        F.max("revenue")
        .over(category_window.rangeBetween(-12, -12))
        .alias("prior_year_revenue"),
        F.sum("revenue").over(ytd_window).alias("year_to_date_revenue"),
    )


def compute_cube_totals(
    facts: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute fact count, distinct customers and revenue over a cube of year, category and country.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up columns: 4 for year, 2 for category, 1 for country.
    """
    with_category = join_lookup_tables(
        facts, {"product_id": products.select("product_id", "product_category")}
    )
    year = F.year("sale_date").alias("sale_year")
    per_customer = with_category.groupBy(year, "product_category", "customer_id").agg(
        _fact_count(), _total_revenue()
    )
    with_country = per_customer.join(
        customers.select("customer_id", "customer_country"), "customer_id", "left"
    )
    cube_cols = ["sale_year", "product_category", "customer_country"]
    totals = with_country.cube(*cube_cols).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("facts").alias("facts"),
        count_distinct("customer_id").alias("customers"),
        money_sum("revenue").alias("revenue"),
    )
    return totals.select("rolled_up", *cube_cols, "facts", "customers", "revenue")


def compute_rolling_sales(facts: DataFrame, days: int = 28) -> DataFrame:
    """Return each product's daily sales with rolling totals over the trailing `days` calendar days.

    Dates without sales are omitted.
    """
    keys = ["product_id", "sale_date"]
    daily = (
        facts.dropna(subset=keys).groupBy(*keys).agg(_total_units(), _total_revenue())
    )
    window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily.withColumns(
        {
            f"{metric}_{days}d": F.sum(metric).over(window)
            for metric in ("units", "revenue")
        }
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by month of first purchase."""
    valid_df = facts.dropna(subset=["customer_id", "sale_date"])
    months = valid_df.groupBy("customer_id").agg(
        collect_set(trunc("sale_date", "month")).alias("months")
    )
    activity = months.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    )
    month_offset = (month_index("month") - month_index("cohort_month")).alias(
        "months_later"
    )
    counts = activity.groupBy("cohort_month", month_offset).agg(
        count("*").alias("active_customers")
    )
    size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_later")
    )
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", expr("active_customers / cohort_size")
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue in each category of the stored star schema."""
    return get_top_products(
        read_stored(spark, data_dir, FACT), read_stored(spark, data_dir, PRODUCT)
    )


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the products in the stored facts as A, B or C by cumulative revenue share."""
    return classify_products_abc(read_stored(spark, data_dir, FACT))


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's purchases in the stored star schema."""
    return summarize_customer_value(
        read_stored(spark, data_dir, FACT), read_stored(spark, data_dir, CUSTOMER)
    )


def seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored sellers by revenue within their country."""
    return rank_sellers(
        read_stored(spark, data_dir, FACT), read_stored(spark, data_dir, SELLER)
    )


def store_supplier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales per store and per supplier from the events, since the fact table has no key for either."""
    events = read_table(spark, data_dir, "sale_events")
    return union_all(
        aggregate_sales_by_name(events, dimension)
        for dimension in NAME_KEYED_DIMENSIONS
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue in the stored star schema with prior periods."""
    return compute_monthly_trend(
        read_stored(spark, data_dir, FACT), read_stored(spark, data_dir, PRODUCT)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored facts by year, product category and customer country, with all subtotals."""
    return compute_cube_totals(
        *(read_stored(spark, data_dir, table) for table in (FACT, PRODUCT, CUSTOMER))
    )


def product_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's rolling 28-day units and revenue from the stored facts."""
    return compute_rolling_sales(read_stored(spark, data_dir, FACT))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention by first-purchase cohort from the stored facts."""
    return compute_cohort_retention(read_stored(spark, data_dir, FACT))


def _fact_count() -> Column:
    return count("*").alias("facts")


def _total_units() -> Column:
    return unit_sum("quantity").alias("units")


def _total_revenue() -> Column:
    return money_sum("total_price").alias("revenue")
