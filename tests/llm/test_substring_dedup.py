"""Tests for suffix arrays and substring deduplication against brute-force reference implementations."""

import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    in_order,
    random_text,
    read_rows,
    collect_results,
)
from tillstar.llm import jobs, substring_dedup
from tillstar.llm.substring_dedup import deduplicate_substrings
from tillstar.llm.suffix_array import build_plcp_array, build_suffix_array


def brute_force(rows: list[tuple], min_length: int) -> dict:
    seen, expected = set(), {}
    for doc_id, text in in_order(rows).items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected[doc_id] = (
            len(data),
            len(data) - len(kept_bytes),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            kept_bytes,
        )
    return expected


def assert_valid_suffix_array(data: bytes) -> None:
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    lcp = build_plcp_array(text, suffix_array)[suffix_array][1:]
    assert lcp.tolist() == [
        len(commonprefix([data[a:], data[b:]])) for a, b in pairwise(suffix_array)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4))
def test_induced_sorting_of_repetitive_texts(symbols, repeats):
    assert_valid_suffix_array(bytes(symbols) * repeats + b"\0")


def test_induced_sorting_of_long_text():
    passage = random_text(random.Random(1), 700, vocabulary=200).encode()
    assert_valid_suffix_array(passage + b"a" * 900 + passage[500:] + b"\0")


@pytest.mark.parametrize(("length", "crowd"), [(5, 2), (40, 3)])
def test_dedup_handles_edge_cases_frequent_passages_and_chunked_texts(
    spark, monkeypatch, length, crowd
):
    monkeypatch.setattr(substring_dedup, "PIECE_BYTES", 3_000)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 50_000)
    rng = random.Random(2)
    passage = random_text(rng, 60)
    rows = [
        (
            n,
            random_text(rng, 9)
            + passage[rng.randrange(99) : -rng.randrange(1, 99)]
            + "é",
        )
        for n in range(30)
    ]
    rows += [
        (50, "ab" * 9_000),
        (51, random_text(rng, 15_000) + passage),
        (52, passage[:20]),
        (53, passage[20:]),
        *EDGE_CASE_ROWS,
    ]
    deduplicated_df = deduplicate_substrings(make_documents(spark, rows), length, crowd)
    assert collect_results(
        deduplicated_df, rows, "n_bytes", "n_removed", "removed", "kept"
    ) == brute_force(rows, length)


def test_dedup_handles_empty_input(spark):
    assert deduplicate_substrings(make_documents(spark, [])).isEmpty()


def test_repeated_strings_job_on_realistic_documents(spark, small_dir):
    expected = brute_force(
        read_rows(small_dir, "SELECT doc_id, text FROM documents"), 100
    )
    assert sorted(jobs.repeated_strings(spark, small_dir).collect()) == [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in expected.items()
    ]
