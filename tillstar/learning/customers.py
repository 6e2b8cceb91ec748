"""Customer behaviour models: segmentation and repurchase prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    lit,
)

from tillstar.functions.numbers import money_sum
from tillstar.model import FACT
from tillstar.runtime import checkpoint_reliably
from tillstar.sources.tables import read_stored

SEED = 7
# The repurchase model is trained on the last full period and on the same season a year earlier.
_SAME_SEASON_MONTHS = 12


def segment_customers(
    facts: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on standardised log RFM features: recency, sale days and spend."""
    history = facts.filter(col("customer_id").isNotNull() & (col("sale_date") < as_of))
    rfm = checkpoint_reliably(
        history.groupBy("customer_id").agg(
            datediff(lit(as_of), F.max("sale_date")).alias("recency_days"),
            count_distinct("sale_date").alias("sale_days"),
            money_sum("total_price").alias("spend"),
        )
    )
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))
    log_features = expr(
        "array(log1p(recency_days), log1p(sale_days), log1p(greatest(spend, 0)))"
    )
    vectors = rfm.withColumn("logs", array_to_vector(log_features))
    scaled = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(
        k=num_segments,
        solver="row",
        seed=SEED,
        maxIter=50,
        tol=0.01,
        predictionCol="segment",
    ).fit(scaled)
    return model.transform(scaled).select(*rfm.columns, "segment")


def predict_repurchase(facts: DataFrame, as_of: date, months: int = 3) -> DataFrame:
    """Predict whether each customer seen before `as_of` buys again within `months` months.

    Returns the predicted `probability` and the actual outcome, `bought_again`. A logistic regression is trained on
    earlier cutoff dates whose outcomes were all known by `as_of`. Later facts are used only for `bought_again`.
    """
    sales = facts.select("customer_id", "sale_date").dropna().distinct()
    month_lags = sorted({0, months, max(months, _SAME_SEASON_MONTHS)})
    snapshots = sales.withColumn(
        "cut_off", explode(array(*(add_months(lit(as_of), -n) for n in month_lags)))
    )
    with_age = snapshots.selectExpr(
        "*", "if(sale_date < cut_off, datediff(cut_off, sale_date), NULL) AS age"
    )
    features = """array(log1p(min(age)), log1p(max(age)), log1p(count(age)), log1p(count_if(age <= 91)),
                        log1p(count_if(age <= 365)), log1p(min(age) * count(age) / (max(age) + 30)))"""
    examples = checkpoint_reliably(
        with_age.groupBy("customer_id", "cut_off")
        .agg(
            count("age").alias("earlier_days"),
            expr(
                f"any(age IS NULL AND sale_date < add_months(cut_off, {months})) AS bought_again"
            ),
            expr(features).alias("figures"),
        )
        .filter("earlier_days > 0")
    ).withColumns(
        {
            "features": array_to_vector(col("figures")),
            "label": col("bought_again").cast("double"),
        }
    )
    training = examples.filter(col("cut_off") < as_of)
    to_score = examples.filter(col("cut_off") == as_of)
    num_examples, num_positives = training.agg(
        count("*"), count_if("bought_again")
    ).first()
    if num_positives in (0, num_examples):
        probability = lit((num_positives + 1) / (num_examples + 2))
    else:
        model = LogisticRegression(regParam=0.01, maxIter=30).fit(training)
        # Round away floating-point noise caused by summation order, so reruns give identical results.
        intercept, *weights = (
            round(float(weight), 6)
            for weight in (model.intercept, *model.coefficients.toArray())
        )
        log_odds = intercept + sum(
            col("figures")[i] * weight for i, weight in enumerate(weights)
        )
        probability = 1 / (1 + exp(-log_odds))
    return to_score.select(
        "customer_id", "bought_again", probability.alias("probability")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 1)
) -> DataFrame:
    """Cluster the customers in the stored facts into five segments by recency, frequency and monetary value."""
    return segment_customers(read_stored(spark, data_dir, FACT), as_of)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict which customers in the stored facts buy again in the quarter starting at `as_of`."""
    return predict_repurchase(read_stored(spark, data_dir, FACT), as_of)
