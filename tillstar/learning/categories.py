"""Predict product categories from other attributes to impute missing values in the product dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    size,
    struct,
)

from tillstar.model import PRODUCT
from tillstar.operators.joins import skew_join
from tillstar.runtime import materialized
from tillstar.sources.tables import read_stored

# Additive smoothing: SMOOTHING is added to each feature count, and UNSEEN_TOTAL to each category's total to
# account for unseen features.
SMOOTHING = 0.01
UNSEEN_TOTAL = 655
_CATEGORICAL_COLUMNS = [
    "product_brand",
    "product_material",
    "product_size",
    "product_color",
    "pet_category",
]
_NUMERIC_COLUMNS = ["product_price", "product_weight"]


def predict_categories(products: DataFrame, is_holdout: Column) -> DataFrame:
    """Predict every product's category with naive Bayes.

    The model is trained on labelled products, except those matching `is_holdout`, which are reserved for evaluation.
    It is a table of counts per feature and category. A product is scored only against categories with which it
    shares a feature, and falls back to the most frequent category if there are none.
    """
    featurized = products.select(
        "product_id",
        "product_category",
        (col("product_category").isNotNull() & is_holdout).alias("held_out"),
        array_distinct(_extract_features()).alias("traits"),
    )
    training = featurized.filter("product_category IS NOT NULL AND NOT held_out")
    agg_exprs = count("*").alias("products"), F.sum(size("traits")).alias("total")
    categories = materialized(training.groupBy("product_category").agg(*agg_exprs))
    most_frequent = categories.selectExpr(
        "max(struct(products, product_category)).product_category"
    ).first()[0]
    feature_counts = (
        training.withColumn("trait", explode("traits"))
        .groupBy("product_category", "trait")
        .count()
    )
    model = materialized(skew_join(feature_counts, categories, ["product_category"]))
    prediction = coalesce("likeliest", lit(most_frequent)).alias("predicted_category")
    classified = featurized.join(
        _predict_top_category(featurized, model), "product_id", "left"
    )
    return classified.select("product_id", "product_category", "held_out", prediction)


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of every stored product, using ids divisible by five as the holdout set."""
    return predict_categories(
        read_stored(spark, data_dir, PRODUCT), col("product_id") % 5 == 0
    )


def _predict_top_category(products: DataFrame, model: DataFrame) -> DataFrame:
    """Return each product's highest-scoring category as `likeliest`.

    The score is a baseline that assumes no matching features, plus the log-likelihood gain of each match.
    Gains are summed as decimals so that identical products get the same score regardless of row order.
    """
    features = products.selectExpr(
        "product_id", "size(traits) AS n_traits", "explode(traits) AS trait"
    )
    baseline_sql = (
        f"first(ln(products) + n_traits * ln({SMOOTHING}D / (total + {UNSEEN_TOTAL})))"
    )
    score = expr(
        f"{baseline_sql} + sum(cast(log1p(count / {SMOOTHING}D) AS decimal(8, 6))) AS score"
    )
    scores = (
        skew_join(features, model, ["trait"])
        .groupBy("product_id", "product_category")
        .agg(score)
    )
    top_category = F.max(struct("score", "product_category"))["product_category"]
    return scores.groupBy("product_id").agg(top_category.alias("likeliest"))


def _extract_features() -> Column:
    """Build an array of name tokens, categorical values and log-scale numeric bins (a factor of about 1.6 each)."""
    tokens = r"coalesce(regexp_extract_all(lower(product_name), r'[\p{L}\p{N}]+', 0), array())"
    categoricals = [f"'{name}=' || lower({name})" for name in _CATEGORICAL_COLUMNS]
    numeric_bins = [f"'{name}=' || floor(2 * ln({name}))" for name in _NUMERIC_COLUMNS]
    return expr(
        f"concat({tokens}, array_compact(array({', '.join(categoricals + numeric_bins)})))"
    )
