"""Tests for market basket reports against brute-force results, with and without wide baskets."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests.support import facts, query, collect_sorted_rows
from tillstar.reports.baskets import (
    compute_product_pagerank,
    find_frequent_itemsets,
    compute_pair_affinity,
    product_basket_rank,
)
from tillstar.reports.expected_sql import SHARED_BASKETS

DAY = date(2023, 5, 1)
_rng = random.Random(5)
BASKETS = [sorted(_rng.sample(range(8), _rng.randint(1, 4))) for _ in range(40)]
BASKETS += [sorted(_rng.sample(range(3, 14), 6 + i % 3)) for i in range(6)] + [
    [20],
    [*range(30, 37)],
]
SUPPORT = Counter(
    itemset
    for basket in BASKETS
    for size in range(1, 9)
    for itemset in combinations(basket, size)
)
WIDE = 5


@pytest.fixture
def sales(spark):
    rows = [
        (DAY, i // 2 - 5, product, i % 2)
        for i, basket in enumerate(BASKETS)
        for product in basket
    ]
    null_key_rows = [
        (None, 1, 1, 1),
        (None, 1, 2, 1),
        (DAY, None, 1, 1),
        (DAY, 99, None, 1),
        (DAY, 1, 1, None),
    ]
    return facts(spark, rows + rows[:9] + null_key_rows)


def assert_matches_pagerank(ranks_df, edges: list[tuple[int, int, int]]) -> None:
    products = sorted({product for src, dst, _ in edges for product in (src, dst)})
    n_products = len(products)
    weights = np.zeros((len(products), len(products)))
    for src, dst, n_baskets in edges:
        weights[products.index(src), products.index(dst)] = n_baskets
    weights += weights.T
    expected = np.linalg.solve(
        np.eye(n_products) - 0.85 * weights / weights.sum(axis=0),
        np.full(n_products, 0.15 / n_products),
    )
    ids, degrees, scores = map(list, zip(*collect_sorted_rows(ranks_df)))
    assert (ids, degrees) == (products, np.count_nonzero(weights, axis=0).tolist())
    assert scores == pytest.approx(expected, rel=1e-7)


def test_pair_affinity_includes_wide_baskets(sales, as_if_large):
    assert collect_sorted_rows(compute_pair_affinity(sales, wide=WIDE)) == [
        (
            *pair,
            support,
            pytest.approx(
                support * len(BASKETS) / SUPPORT[pair[:1]] / SUPPORT[pair[1:]]
            ),
        )
        for pair, support in sorted(SUPPORT.items())
        if len(pair) == 2 and support >= 2
    ]


def test_frequent_itemsets_include_wide_baskets(sales, as_if_large):
    frequent_itemsets = [
        (itemset, support)
        for itemset, support in SUPPORT.items()
        if len(itemset) > 1 and support >= 3
    ]
    assert collect_sorted_rows(
        find_frequent_itemsets(sales, min_baskets=3, wide=WIDE)
    ) == sorted(
        (",".join(map(str, itemset)), len(itemset), support)
        for itemset, support in frequent_itemsets
    )


def test_pagerank_includes_wide_baskets(sales):
    assert_matches_pagerank(
        compute_product_pagerank(sales, wide=WIDE),
        [(*pair, SUPPORT[pair]) for pair in SUPPORT if len(pair) == 2],
    )


def test_many_wide_baskets_are_not_exploded_into_pairs(spark):
    """Exploding these 100 baskets would produce over a billion pairs."""
    columns = (
        "id div 5000 AS customer_id",
        "1L AS seller_id",
        f"DATE'{DAY}' AS sale_date",
        "id AS product_id",
    )
    sales_df = spark.range(500_000).selectExpr(*columns)
    single_item_df = sales_df.selectExpr(
        "-1 - product_id AS customer_id", "seller_id", "sale_date", "product_id"
    )
    assert compute_pair_affinity(sales_df.union(single_item_df)).isEmpty()
    assert find_frequent_itemsets(sales_df).isEmpty()
    ranks_df = compute_product_pagerank(sales_df, tolerance=0.5).toDF(
        "product_id", "neighbours", "score"
    )
    rank_groups = ranks_df.selectExpr(
        "neighbours", "round(500000 * score, 6) AS share"
    ).groupBy("neighbours", "share")
    assert collect_sorted_rows(rank_groups.count()) == [(4999, 1, 500_000)]


def test_pagerank_on_realistic_baskets(spark, small_dir):
    assert_matches_pagerank(
        product_basket_rank(spark, small_dir), query(small_dir, SHARED_BASKETS)
    )
