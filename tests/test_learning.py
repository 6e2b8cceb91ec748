"""Test that the models outperform simple baselines on held-out data and handle sparse data and edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import facts, query, collect_sorted_rows, table
from tillstar.learning.categories import predict_categories, product_category_fill
from tillstar.learning.customers import (
    customer_segments,
    repeat_purchase_scores,
    predict_repurchase,
    segment_customers,
)
from tillstar.learning.demand import category_demand_forecast, forecast
from tillstar.learning.recommendations import product_recommendations, recommend
from tillstar.model import FACT, PRODUCT
from tillstar.sources.tables import read_stored

SPRING = date(2023, 4, 1)
AUTUMN = date(2023, 10, 1)


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_segments_have_lower_inertia_than_spend_quintiles(spark, large_dir):
    result = (
        customer_segments(spark, large_dir).orderBy("spend", "customer_id").collect()
    )
    rfm_sql = """
        SELECT customer_id, DATE '2024-01-01' - max(sale_date), count(DISTINCT sale_date), coalesce(sum(total_price), 0)
        FROM stored_facts WHERE customer_id IS NOT NULL AND sale_date < '2024-01-01' GROUP BY 1 ORDER BY 4, 1"""
    assert [row[:4] for row in result] == query(large_dir, rfm_sql)
    log_rfm = np.log1p(np.array([row[1:4] for row in result], dtype=float).clip(0))
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = np.array([row.segment for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert compute_inertia(points, labels) <= 0.9 * compute_inertia(
        points, np.arange(len(points)) * 5 // len(points)
    )


def test_identical_customers_share_a_segment(spark):
    result = segment_customers(
        facts(
            spark, [(SPRING, 1), (SPRING, 2), (None, 3), (SPRING, None), (AUTUMN, 4)]
        ),
        AUTUMN,
    )
    assert collect_sorted_rows(result) == [(1, 183, 1, 0, 0), (2, 183, 1, 0, 0)]


def test_repurchase_scores_meet_auc_threshold_without_data_leakage(spark, large_dir):
    scores = repeat_purchase_scores(spark, large_dir).orderBy("customer_id").toPandas()
    labels_sql = """
        SELECT customer_id, bool_or(sale_date BETWEEN '2023-10-01' AND '2023-12-31') FROM stored_facts
        WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min(sale_date) < '2023-10-01' ORDER BY 1"""
    assert list(zip(scores.customer_id, scores.bought_again)) == query(
        large_dir, labels_sql
    )
    positive_count = scores.bought_again.sum()
    negative_count = (~scores.bought_again).sum()
    auc = (
        scores.probability.rank()[scores.bought_again].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert auc >= 0.75
    assert scores.probability.mean() == pytest.approx(
        scores.bought_again.mean(), abs=0.1
    )
    history_df = read_stored(spark, large_dir, FACT).where(col("sale_date") < AUTUMN)
    history_only_scores = (
        predict_repurchase(history_df, AUTUMN).orderBy("customer_id").toPandas()
    )
    assert history_only_scores.probability.tolist() == pytest.approx(
        scores.probability.tolist(), abs=1e-9
    )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    purchases_sql = "FROM (SELECT customer_id, product_id, sale_date FROM stored_facts) WHERE COLUMNS(*) NOTNULL"
    for customer, product, day in query(large_dir, purchases_sql):
        (train_purchases if day < AUTUMN else test_purchases)[customer].add(product)
    for customer, *recommendation in collect_sorted_rows(
        product_recommendations(spark, large_dir)
    ):
        recommendations[customer].append(recommendation)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = 0
    baseline_hits = 0
    for customer, purchased in train_purchases.items():
        baseline = [product for product in best_sellers if product not in purchased][
            :10
        ]
        ranks, products, scores = map(list, zip(*recommendations[customer]))
        assert ranks == list(range(1, len(baseline) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(products) & buyer_counts.keys() - purchased) == len(baseline)
        hits += bool(test_purchases[customer].intersection(products))
        baseline_hits += bool(test_purchases[customer].intersection(baseline))
    assert recommendations.keys() == train_purchases.keys()
    assert hits >= 1.2 * baseline_hits


def test_recommends_all_unpurchased_products_in_small_catalog(spark, as_if_large):
    rows = [(SPRING, 2**40, product) for product in (1, 2, 2, -(2**40))]
    rows += [(SPRING, 7, 1), (AUTUMN, 7, 2), (None, 8, 9)]
    assert collect_sorted_rows(
        recommend(facts(spark, rows), AUTUMN), "customer_id", "product_id"
    ) == [(7, -(2**40)), (7, 2)]


def test_forecast_outperforms_trailing_mean_without_data_leakage(spark, large_dir):
    daily_counts_sql = """
        SELECT (product_category, sale_date - DATE '2023-12-04'), count(*)
        FROM stored_facts LEFT JOIN stored_products USING (product_id) WHERE sale_date IS NOT NULL GROUP BY 1"""
    counts = Counter(dict(query(large_dir, daily_counts_sql)))
    start = date(2023, 12, 4)
    result = collect_sorted_rows(category_demand_forecast(spark, large_dir))
    assert {
        (category, (day - start).days): actual for category, day, actual, _ in result
    } == {
        (category, offset): counts[category, offset]
        for category, day in counts
        if day < 0
        for offset in range(28)
    }
    absolute_error = sum(abs(actual - predicted) for _, _, actual, predicted in result)
    trailing_means = {
        category: sum(counts[category, day] for day in range(-28, 0)) / 28
        for category, *_ in result
    }
    assert absolute_error <= 0.95 * sum(
        abs(actual - trailing_means[category]) for category, _, actual, _ in result
    )
    history_df = read_stored(spark, large_dir, FACT).where(col("sale_date") < start)
    history_only_result = collect_sorted_rows(
        forecast(history_df, read_stored(spark, large_dir, PRODUCT), start)
    )
    assert [row[3] for row in history_only_result] == [row[3] for row in result]


def test_forecast_captures_december_seasonality(spark):
    days = [date(2023, 12, 3) - timedelta(days=offset) for offset in range(1100)]
    sales = [(day, 1, 1) for day in days] * 20 + [
        (day, 1, 2) for day in days if day.month == 12
    ] * 10
    products_df = table(spark, PRODUCT.schema, [(1, None, "food"), (2, None, "gifts")])
    forecast_df = forecast(
        facts(spark, [*sales, (date(1970, 1, 1), 1, 1)]), products_df, date(2023, 12, 4)
    )
    daily_means = dict(
        forecast_df.groupBy("product_category").avg("forecast_facts").collect()
    )
    assert (
        daily_means["food"] == pytest.approx(20, rel=0.5) and daily_means["gifts"] > 1
    )


def test_category_predictions_meet_holdout_accuracy_threshold(spark, large_dir):
    result = product_category_fill(spark, large_dir).collect()
    sql = "SELECT product_id, product_category, product_category NOTNULL AND product_id % 5 = 0 FROM stored_products"
    assert sorted(row[:3] for row in result) == sorted(query(large_dir, sql))
    assert all(row.predicted_category for row in result)
    assert (
        np.mean(
            [
                row.predicted_category == row.product_category
                for row in result
                if row.held_out
            ]
        )
        >= 0.8
    )


def test_categories_come_only_from_training_products(spark):
    rows = [
        (1, "Ball", "Toy"),
        (2, "Oats", ""),
        (3, "Ball", "Unseen"),
        (4, "Oats", None),
        (5, None, None),
    ]
    predictions_df = predict_categories(
        table(spark, PRODUCT.schema, rows), col("product_id") == 3
    )
    *named_predictions, (_, null_name_category) = collect_sorted_rows(
        predictions_df, "product_id", "predicted_category"
    )
    assert named_predictions == [(1, "Toy"), (2, ""), (3, "Toy"), (4, "")]
    assert null_name_category in ("Toy", "")


def test_category_prediction_handles_high_cardinality(spark, as_if_large):
    rows = [
        (product_id, f"item{product_id // 2}", f"kind {product_id // 2}")
        for product_id in range(40_000)
    ]
    predictions_df = predict_categories(
        table(spark, PRODUCT.schema, rows), col("product_id") % 2 == 0
    )
    assert predictions_df.where("predicted_category = product_category").count() == len(
        rows
    )


@pytest.mark.parametrize(
    "job",
    [
        customer_segments,
        repeat_purchase_scores,
        product_recommendations,
        category_demand_forecast,
        product_category_fill,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
