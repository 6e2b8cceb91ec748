"""Recommend products that a customer has not purchased yet.

Scoring every product for every customer does not scale. Instead, customers are clustered on latent
factors from matrix factorisation, and products are ranked once per cluster. Each customer is then
joined to just enough top-ranked candidates to fill their list after past purchases are excluded.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lit, min_by, row_number

from tillstar.model import FACT
from tillstar.operators.joins import skew_join
from tillstar.operators.ordered import with_running_totals
from tillstar.runtime import checkpoint_reliably, materialized, get_shuffle_partitions
from tillstar.sources.tables import read_stored

SEED = 7
ALS_RANK = 12
PURCHASES_PER_BLOCK = 100_000
# To limit skew, accounts with more products than this (e.g. a shop's counter) are split into buckets of this size.
PRODUCTS_PER_BUCKET = 1_000
# A cluster's purchase rates are smoothed as if it also had this many average customers.
PRIOR_CUSTOMER_COUNT = 20


def recommend(
    facts: DataFrame, as_of: date, top_k: int = 10, num_clusters: int = 20
) -> DataFrame:
    """Return the `top_k` unpurchased products for each customer seen before `as_of`.

    `score` estimates the fraction of customers in the same cluster who buy the product.
    """
    history = facts.filter(col("sale_date") < as_of)
    purchases = materialized(
        history.select("customer_id", "product_id").dropna().distinct()
    )
    customers = checkpoint_reliably(_cluster_customers(purchases, num_clusters))
    buckets = customers.selectExpr(
        "*", f"explode(sequence(1L, bought + {top_k}, {PRODUCTS_PER_BUCKET})) AS first"
    )
    rank_sql = f"explode(sequence(first, least(first + {PRODUCTS_PER_BUCKET - 1}, bought + {top_k}))) AS rank"
    candidate_ranks = buckets.repartition("customer_id", "first").selectExpr(
        "customer_id", "taste", rank_sql
    )
    candidates = skew_join(
        candidate_ranks,
        _rank_products(purchases, customers, num_clusters),
        ["taste", "rank"],
    )
    unpurchased = candidates.join(purchases, ["customer_id", "product_id"], "left_anti")
    position = (
        row_number()
        .over(Window.partitionBy("customer_id").orderBy("rank"))
        .alias("place")
    )
    return unpurchased.select("customer_id", position, "product_id", "score").filter(
        col("place") <= top_k
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 10, 1)
) -> DataFrame:
    """Recommend ten products to each customer, based on the stored facts before `as_of`."""
    return recommend(read_stored(spark, data_dir, FACT), as_of)


def _cluster_customers(purchases: DataFrame, num_clusters: int) -> DataFrame:
    """Return each customer's purchased product count (`bought`) and cluster id (`taste`)."""
    customers = purchases.groupBy("customer_id").agg(count("*").alias("bought"))
    num_purchases = purchases.count()
    if not num_purchases:
        return customers.withColumn("taste", lit(0))
    bucket = expr(
        f"pmod(xxhash64(product_id), ceil(bought / {PRODUCTS_PER_BUCKET})) AS lane"
    )
    bucketed = materialized(
        skew_join(purchases, customers, ["customer_id"]).select("*", bucket)
    )
    users = _add_index(
        bucketed.select("customer_id", "lane", "bought").distinct(),
        "user",
        num_purchases,
    )
    items = _add_index(purchases.select("product_id").distinct(), "item", num_purchases)
    indexed = skew_join(bucketed, items, ["product_id"]).join(
        users, ["customer_id", "lane"]
    )
    ratings = materialized(indexed.selectExpr("user", "item", "1F AS rating"))
    num_blocks = min(
        get_shuffle_partitions(purchases.sparkSession),
        num_purchases // PURCHASES_PER_BLOCK + 1,
    )
    als = ALS(
        rank=ALS_RANK, maxIter=5, implicitPrefs=True, alpha=10, seed=SEED
    ).setNumBlocks(num_blocks)
    factors = als.fit(ratings).userFactors.select(
        "id", array_to_vector(col("features")).alias("factors")
    )
    embeddings = Normalizer(inputCol="factors", outputCol="features").transform(factors)
    # Unlike the default solver, the row solver handles having fewer distinct embeddings than clusters.
    model = KMeans(
        k=num_clusters, solver="row", maxIter=10, seed=SEED, predictionCol="taste"
    ).fit(embeddings)
    clustered = users.join(
        model.transform(embeddings).selectExpr("id AS user", "taste"), "user"
    )
    return clustered.groupBy("customer_id", "bought").agg(
        min_by("taste", "lane").alias("taste")
    )


def _add_index(keys: DataFrame, index_col: str, max_rows: int) -> DataFrame:
    """Assign sequential ids to distinct rows in sort order. ALS needs 32-bit ids; hashing 64-bit ids would collide."""
    indexed = with_running_totals(keys, [], keys.columns, {index_col: lit(1)}, max_rows)
    return materialized(indexed.select(*keys.columns, index_col))


def _rank_products(
    purchases: DataFrame, customers: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute every product's `score` and `rank` within each customer cluster."""
    cluster_sizes = dict(customers.groupBy("taste").count().collect())
    with_cluster = skew_join(
        purchases, customers.select("customer_id", "taste"), ["customer_id"]
    )
    prior_sql = f"{PRIOR_CUSTOMER_COUNT} * count(*) / {sum(cluster_sizes.values())}"
    rates_sql = ", ".join(
        f"(count_if(taste = {cluster_id}) + {prior_sql}) / {cluster_sizes.get(cluster_id, 0) + PRIOR_CUSTOMER_COUNT}"
        for cluster_id in range(num_clusters)
    )
    products = with_cluster.groupBy("product_id").agg(
        expr(f"array({rates_sql}) AS scores")
    )
    scores = products.selectExpr("product_id", "posexplode(scores) AS (taste, score)")
    with_sort_key = scores.withColumn("falling", -col("score"))
    ranked = with_running_totals(
        with_sort_key, ["taste"], ["falling", "product_id"], {"rank": lit(1)}
    )
    return ranked.select("taste", "rank", "product_id", "score")
