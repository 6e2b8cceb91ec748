"""Tests that winnowing detects the same contamination as a brute-force n-gram search."""

import random
import re

import pytest

from tests.llm.corpus import (
    LOWER,
    EDGE_CASE_ROWS,
    SENTENCE,
    assert_matches_sql,
    make_documents,
    in_order,
    random_text,
    collect_results,
)
from tests.support import table
from tillstar.llm import expected_sql, jobs
from tillstar.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force(text: str, items: list[tuple]) -> tuple:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)
            )
        )

    words, matched_ids = tokenize(text), set()
    hit_mask = bytearray(len(words))
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(10, len(item_words))
        ngrams = {
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for start in (i for i in range(len(words)) if words[i : i + width] in ngrams):
            hit_mask[start : start + width] = b"x" * width
            matched_ids.add(item_id)
    spans = [match.span() for match in re.finditer(b"x+", hit_mask)]
    return (
        len(words),
        hit_mask.count(b"x"),
        spans,
        sorted(matched_ids - {None}),
        bool(matched_ids),
    )


@pytest.mark.parametrize("gram", [2, 5])
def test_matches_brute_force_with_short_items_and_tied_hashes(spark, as_if_large, gram):
    rng = random.Random(gram)
    items = [
        (item_id, random_text(rng, n_words, vocabulary=2))
        for item_id, n_words in enumerate([7, 9, 10, 11, 30])
    ]
    items += [
        (10, "Rare!"),
        (10, "two_words"),
        (11, items[2][1]),
        (12, None),
        (13, "?!"),
        (None, SENTENCE),
    ]
    rows = [
        (doc_id, random_text(rng, 3 * doc_id, vocabulary=2)) for doc_id in range(60)
    ]
    rows += [
        (70, "RARE, rare: two"),
        (71, random_text(rng, 50_000) + " Two-Words"),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_contamination(
        make_documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items), gram=gram
    )
    assert collect_results(
        result_df, rows, "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    ) == {doc_id: brute_force(text, items) for doc_id, text in in_order(rows).items()}


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        make_documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
    assert (
        find_contamination(
            make_documents(spark, EDGE_CASE_ROWS), table(spark, BENCHMARK_SCHEMA, [])
        )
        .filter("contaminated")
        .isEmpty()
    )


def test_benchmark_overlap_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.benchmark_overlap(spark, small_dir), small_dir, expected_sql.BENCHMARK_HITS
    )
