"""Tests that compare the skew-aware operators with simple reference implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct

from tests.support import collect_sorted_rows, table
from tillstar.operators.components import connected_components
from tillstar.operators.joins import KeySalter, skew_join
from tillstar.operators.latest import latest_per_key
from tillstar.operators.ordered import (
    RangeSlicer,
    with_previous_row,
    with_running_totals,
)
from tillstar.operators.pagerank import pagerank
from tillstar.operators.similar import find_similar_texts

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "", 'a"b', "é", "z"]
    rows = [
        (rng.choice(keys), seq, rng.choice([None, -1, 2, 5]))
        for seq in rng.sample(range(-9999, 9999), 1200)
    ]
    return table(spark, "key string, seq bigint, amount int", rows)


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        (1, 2, None),
        (1, 1, "old"),
        (2, None, "stored"),
        (2, -(2**63), "event"),
        (3, None, "stored"),
    ]
    latest_df = latest_per_key(
        table(spark, "key int, seq bigint, value string", rows), ["key"]
    )
    assert collect_sorted_rows(latest_df, "key", "value") == [
        (1, None),
        (2, "event"),
        (3, "stored"),
    ]


def test_previous_row_matches_window_lag(skewed):
    expected_df = skewed.select(
        "*", lag(struct("seq", "amount")).over(Window.partitionBy("key").orderBy("seq"))
    )
    assert collect_sorted_rows(
        with_previous_row(skewed, ["key"], ["seq"])
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_sum(skewed, keys):
    window = Window.partitionBy(*keys)
    expected_df = skewed.select(
        "*", F.sum("amount").over(window.orderBy("seq")), F.sum("amount").over(window)
    )
    assert collect_sorted_rows(
        with_running_totals(skewed, keys, ["seq"], {"sum": col("amount")})
    ) == collect_sorted_rows(expected_df)


def test_range_slicer_splits_hot_key_into_small_slices(skewed):
    sliced_df = RangeSlicer(skewed, ["key"], ["seq"], 1200).assign(skewed)
    assert sliced_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 150


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = table(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), (None, 3), ("é", 4), ("unused", 5)],
    )
    assert collect_sorted_rows(
        skew_join(skewed, right_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(right_df, "key", how))


def test_salting_splits_hot_key_into_small_buckets(skewed):
    salter = KeySalter(skewed, ["key"])
    assert (
        salter.deal(skewed).groupBy(salter.on).count().agg(F.max("count")).first()[0]
        < 100
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *((900, leaf) for leaf in range(500, 700)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    expected = (
        dict.fromkeys(chain, 100)
        | dict.fromkeys([900, *range(500, 700)], 500)
        | {1: 1, 2: 1, 7: 7, 8: 8}
    )
    nodes_df = table(spark, "node bigint", [(node,) for node in expected])
    assert collect_sorted_rows(
        connected_components(nodes_df, table(spark, "a bigint, b bigint", edges))
    ) == sorted(expected.items())


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_find_similar_texts_matches_brute_force(spark):
    rng = random.Random(4)
    texts = {"", "a", "ab", "é🐈", "anna lee-smith"}
    while len(texts) < 300:
        text = rng.choice(sorted(texts))
        pos = rng.randint(0, len(text))
        texts.add(
            text[:pos]
            + rng.choice(["", "a", "é", "🐈"])
            + text[pos + rng.randint(0, 1) :]
        )
    blocks = {1: texts, 2: {"anna", "anne", "bob"}, 3: {"anna"}}
    expected = [
        (block, left, right, distance)
        for block, members in blocks.items()
        for left, right in itertools.combinations(
            sorted(members, key=lambda text: (len(text), text)), 2
        )
        if (distance := edit_distance(left, right)) <= 2
    ]
    df = table(
        spark,
        "block int, text string",
        [(block, text) for block in blocks for text in blocks[block]] * 2,
    )
    assert collect_sorted_rows(find_similar_texts(df)) == sorted(expected)


def test_pagerank_matches_exact_solution_on_slowly_mixing_graph(spark):
    weights = np.zeros((12, 12))
    path_edges = [(node, node + 1, node + 1) for node in range(7)]
    star_edges = [(8, 9, 1), (8, 10, 50), (8, 11, 1)]
    for src, dst, weight in path_edges + star_edges:
        weights[src, dst] = weights[dst, src] = weight
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    expected = np.linalg.solve(
        np.eye(12) - 0.85 * weights / weights.sum(axis=0), np.full(12, 0.15 / 12)
    )
    scores = collect_sorted_rows(
        pagerank(table(spark, "node bigint, other bigint, weight bigint", edges))
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-7)
