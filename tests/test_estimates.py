"""Tests that estimates and samples match exact results within their stated error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from tests.support import query, collect_sorted_rows
from tillstar.audits.facts import sample_per_store, store_audit_sample
from tillstar.model import DIMENSIONS
from tillstar.reports import estimates
from tillstar.sources.tables import read_table


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_dimension_sizes(spark, data_dir):
    expected = []
    for dimension in DIMENSIONS:
        key = dimension.key.field
        [(n_events, n_keys)] = query(
            data_dir, f"SELECT count({key}), count(DISTINCT {key}) FROM sale_events"
        )
        expected.append((dimension.name, n_events, approx_count(n_keys)))
    assert collect_sorted_rows(
        estimates.approx_dimension_sizes(spark, data_dir)
    ) == sorted(expected)


def test_buyers_per_period(spark, data_dir):
    exact_sql = """
        SELECT grain, date_trunc(grain, sale_date)::DATE, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM stored_facts)
        WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    expected = [
        (*period, approx_count(n_buyers))
        for *period, n_buyers in query(data_dir, exact_sql)
    ]
    assert (
        collect_sorted_rows(estimates.approx_buyers_rollup(spark, data_dir)) == expected
    )


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT product_category, list(sale_total_price ORDER BY sale_total_price)
        FROM sale_events WHERE sale_total_price IS NOT NULL GROUP BY ALL"""
    totals = dict(query(data_dir, exact_sql))
    result = estimates.approx_sale_quantiles(spark, data_dir).collect()
    assert {row.product_category: row.events for row in result} == {
        name: len(totals[name]) for name in totals
    }
    for row in result:
        sorted_totals, tolerance = totals[row.product_category], 0.001 * row.events + 1
        for name, quantile in estimates.QUANTILES.items():
            ranks = range(
                bisect_left(sorted_totals, row[name]) + 1,
                bisect_right(sorted_totals, row[name]) + 1,
            )
            assert any(abs(rank - quantile * row.events) <= tolerance for rank in ranks)


def test_hot_keys(spark, data_dir):
    result = collect_sorted_rows(estimates.approx_hot_keys(spark, data_dir))
    for dimension in DIMENSIONS:
        key = dimension.key.field
        exact_sql = f"SELECT {key}::VARCHAR, count(*) FROM sale_events WHERE {key} NOTNULL GROUP BY 1"
        counts = dict(query(data_dir, exact_sql))
        tolerance = 0.001 * sum(counts.values())
        top_counts = sorted(counts.values(), reverse=True)[:10]
        ranks, keys, estimated_counts = zip(
            *(row[1:] for row in result if row[0] == dimension.name)
        )
        assert list(ranks) == list(range(1, len(set(keys)) + 1))
        assert [counts[key] for key in keys] == pytest.approx(
            top_counts, abs=2 * tolerance
        )
        assert [counts[key] for key in keys] == pytest.approx(
            sorted(estimated_counts, reverse=True), abs=tolerance
        )


def test_uniformly_distributed_keys_are_counted_exactly(spark):
    events_df = spark.range(30_000).select(
        *(col("id").alias(dimension.key.field) for dimension in DIMENSIONS)
    )
    assert (
        collect_sorted_rows(estimates.find_hot_keys(events_df), "approx_events")
        == [(1,)] * 50
    )


def test_audit_sample_is_complete_uniform_and_deterministic(spark, data_dir):
    seqs_by_store = dict(
        query(
            data_dir,
            "SELECT store_name, list(seq ORDER BY seq) FROM sale_events GROUP BY ALL",
        )
    )
    sample = collect_sorted_rows(store_audit_sample(spark, data_dir))
    relative_ranks = []
    for store, seqs in seqs_by_store.items():
        store_sample = [row for row in sample if row[0] == store]
        assert [(i, size) for _, i, _, size in store_sample] == [
            (i + 1, len(seqs)) for i in range(min(20, len(seqs)))
        ]
        ranks = [seqs.index(seq) for _, _, seq, _ in store_sample]
        assert ranks == sorted(set(ranks))
        relative_ranks += [(rank + 0.5) / len(seqs) for rank in ranks if len(seqs) > 20]
    assert statistics.mean(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )
    assert (
        collect_sorted_rows(
            sample_per_store(read_table(spark, data_dir, "sale_events").repartition(5))
        )
        == sample
    )
