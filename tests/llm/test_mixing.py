"""Tests for source mixing: capped targets, min-cost flow against brute force, and sampling against the flow."""

import random
from collections import Counter
from itertools import cycle, product

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    read_rows,
    collect_results,
    split_words,
)
from tillstar.llm import jobs
from tillstar.llm.flow import capped_targets, min_cost_max_flow
from tillstar.llm.mixing import Mixture

PATTERNS = [("a",), ("a", "b"), ("b", None), (None,)]
SCHEMA = "doc_id bigint, text string, sources array<string>"


def test_capped_targets_redistributes_excess_within_limits():
    limits = {"a": 10, "b": 55, "c": 900, "unweighted": 50}
    weights = {"a": 3, "b": 2, "c": 1}
    assert capped_targets(limits, weights, 120) == {
        "a": 10,
        "b": 55,
        "c": 55,
        "unweighted": 0,
    }
    assert capped_targets(limits, weights, 9999) == limits | {"unweighted": 0}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    sizes = {pattern: rng.randint(0, 2) for pattern in PATTERNS}
    quotas = {source: rng.randint(0, 3) for source in ("a", "b", None)}
    edges = [(pattern, source) for pattern in PATTERNS for source in pattern]

    def score_allocation(amounts) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(edges, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 3 * sizes[p] for p in sizes) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        return sum(amounts), -sum(
            (token // sizes[p] + 1) ** 2 for p in sizes for token in range(outflow[p])
        )

    flow = min_cost_max_flow(sizes, quotas, max_epochs=3)
    assert score_allocation([flow[p][s] for p, s in edges]) == max(
        map(score_allocation, product(range(4), repeat=len(edges)))
    )


def test_assigns_multi_source_documents_to_minimize_repetition(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, rng.randint(1, 20)), list(PATTERNS[n % 2]))
        for n in range(200)
    ]
    rows += [
        (*row, sources)
        for row, sources in zip(EDGE_CASE_ROWS, cycle([None, [], [None], [None, None]]))
    ]

    def sample_and_check_targets(docs, seed=0) -> dict:
        mixture = Mixture(docs, col("sources"))
        targets = {
            "a": mixture.pattern_sizes[("a",)],
            "b": 0.5 * mixture.pattern_sizes["a", "b"],
            None: 1e9,
        }
        results = collect_results(
            mixture.select(targets, 2, seed), rows, "size", "taken", "taken_for"
        )
        for source in "ab":
            assert sum(
                size * sources.count(source) for size, _, sources in results.values()
            ) == pytest.approx(targets[source], abs=10)
        return results

    results = sample_and_check_targets(make_documents(spark, rows, SCHEMA))
    assert all(results[n][2] in ([["a"]], [[], ["b"]])[n % 2] for n in range(200))
    assert results[903] == (15, 30, [None, None]) and results[900] == (0, 0, [])
    assert (
        sample_and_check_targets(
            make_documents(spark, rows[::-1], SCHEMA).repartition(3)
        )
        == results
    )
    assert (
        sample_and_check_targets(make_documents(spark, rows, SCHEMA), seed=1) != results
    )


def test_mixture_rejects_too_many_patterns_and_accepts_empty_input(spark):
    with pytest.raises(ValueError, match="max_patterns"):
        Mixture(
            make_documents(spark, [(1, "a", ["a"]), (2, "b", ["b"])], SCHEMA),
            col("sources"),
            max_patterns=1,
        )
    assert (
        Mixture(make_documents(spark, [], SCHEMA), col("sources"))
        .select({}, 2)
        .isEmpty()
    )


def test_source_mix_job_meets_targets_within_tolerance(spark, small_dir):
    rows = read_rows(small_dir, "SELECT doc_id, text, source FROM documents")
    results = {row.doc_id: row for row in jobs.source_mix(spark, small_dir).collect()}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, source in rows:
        assert results[doc_id].size == len(split_words(text)) and results[
            doc_id
        ].taken / results[doc_id].size in (0, 1, 2)
        source_sizes[source] += results[doc_id].size
        sampled_sizes[source] += results[doc_id].taken
    limits = {source: 2 * size for source, size in source_sizes.items()}
    targets = capped_targets(
        limits,
        dict(zip(sorted(source_sizes), cycle([3, 1, 2]))),
        1.5 * source_sizes.total(),
    )
    assert all(
        results[doc_id][2:4] == (source_sizes[source], targets[source])
        for doc_id, _, source in rows
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
