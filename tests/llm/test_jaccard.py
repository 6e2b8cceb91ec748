"""Tests for Jaccard similarity clusters and pairs against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    LOWER,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents,
    in_order,
    random_text,
    collect_results,
    split_words,
)
from tests.support import collect_sorted_rows
from tillstar.llm import expected_sql, jaccard, jobs
from tillstar.llm.jaccard import similar_pairs, similarity_classes


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts by making small edits to earlier ones, so that many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [random_text(rng, n_words, vocabulary=30) for n_words in (2, 3, 12, 40, 90)]
    while len(texts) < 150:
        texts.append(apply_random_edits(rng, rng.choice(texts[2:]), rng.randint(0, 2)))
    return list(enumerate(rng.sample(texts, len(texts))))


def brute_force(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> tuple[dict, dict]:
    words_by_id = {
        doc_id: split_words(text.translate(LOWER))
        for doc_id, text in in_order(rows).items()
    }
    shingles = {
        doc_id: {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }
        for doc_id, words in words_by_id.items()
    }
    pairs = ((a, b) for a, b in combinations(shingles, 2) if shingles[a])
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    return shingles, {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


@pytest.mark.parametrize(
    ("size", "threshold"), [(4, Fraction(17, 20)), (1, Fraction(4, 5))]
)
def test_similarity_classes_match_brute_force_connected_components(
    spark, size, threshold
):
    long_text = random_text(random.Random(1), 60_000)
    boundary_rows = [
        (700 + n_shingles, " ".join(f"t{n}" for n in range(n_shingles + size - 1)))
        for n_shingles in (13, 16, 17, 20)
    ]
    rows = [
        *generate_near_duplicates(size),
        (600, long_text),
        (601, long_text[9_000:]),
        *boundary_rows,
        *EDGE_CASE_ROWS,
    ]
    shingles, edges = brute_force(rows, size, threshold)
    components = {doc_id: [doc_id] for doc_id in shingles}
    for a, b in edges:
        merged = [
            doc_id
            for doc_id in shingles
            if doc_id in components[a] or doc_id in components[b]
        ]
        components |= dict.fromkeys(merged, merged)
    clusters_df = similarity_classes(
        make_documents(spark, rows), size, float(threshold)
    )
    assert collect_results(
        clusters_df, rows, "n_shingles", "component_id", "is_representative"
    ) == {
        doc_id: (len(shingles[doc_id]), component[0], component[0] == doc_id)
        for doc_id, component in components.items()
    }


def test_similar_pairs_finds_all_matches_between_distinct_shingle_sets(
    spark, as_if_large, with_relays
):
    rows = generate_near_duplicates(9)
    _, edges = brute_force(rows, 5, Fraction(4, 5))
    duplicate_ids = {b for (_, b), similarity in edges.items() if similarity == 1}
    expected = [
        (*pair, pytest.approx(float(similarity)))
        for pair, similarity in edges.items()
        if not duplicate_ids & set(pair)
    ]
    assert collect_sorted_rows(similar_pairs(make_documents(spark, rows))) == expected


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard._SetJoin.links

    def links_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard._SetJoin, "links", links_spy)
    rng = random.Random(3)
    base_text = random_text(rng, 200)
    rows = [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(1500)]
    assert collect_sorted_rows(
        similarity_classes(make_documents(spark, rows))
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 10 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_corpus_and_blank_documents(spark, rows):
    clusters_df = similarity_classes(make_documents(spark, rows))
    assert collect_results(clusters_df, rows, "n_shingles", "component_id") == {
        doc_id: (0, doc_id) for doc_id, _ in rows
    }


def test_near_duplicate_classes_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.near_duplicate_classes(spark, small_dir),
        small_dir,
        expected_sql.SHINGLE_COMPONENTS,
    )
