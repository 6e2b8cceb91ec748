"""Tests for line-level deduplication across documents."""

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SENTENCE,
    assert_matches_sql,
    make_documents,
    collect_results,
)
from tillstar.llm import expected_sql, jobs
from tillstar.llm.line_dedup import drop_repeated_lines

NOTICE = "All rights reserved é"
SHORT = "é" * 19
TWICE = "Only two documents hold this line"


def test_removes_repeated_lines_from_all_but_last_document(spark, as_if_large):
    rows = [
        (1, f"{NOTICE}\n{SHORT}\n\n{TWICE}\n{TWICE}"),
        (
            2,
            f"own\n \t{NOTICE.upper().replace('É', 'é')}\r\n{SHORT}\n{NOTICE.upper()}\n",
        ),
        (3, f"{NOTICE}\n" * 50_000 + SHORT),
        (4, f"{NOTICE}\n{NOTICE}\n{TWICE}"),
        (4, f"{NOTICE}\n{NOTICE}\n{TWICE}"),
        *EDGE_CASE_ROWS,
    ]
    results = collect_results(
        drop_repeated_lines(make_documents(spark, rows)),
        rows,
        "text",
        "n_lines",
        "n_dropped",
    )
    assert [
        results[doc_id] for doc_id in (1, 2, 3, 4, 900, 901, 902, None, 903, 904)
    ] == [
        (f"{SHORT}\n\n{TWICE}\n{TWICE}", 5, 1),
        (f"own\n{SHORT}\n{NOTICE.upper()}\n", 5, 1),
        (SHORT, 50_001, 50_000),
        (rows[3][1], 3, 0),
        ("", 1, 0),
        ("", 1, 0),
        (" \n\t", 2, 0),
        ("", 1, 1),
        ("", 1, 1),
        (SENTENCE, 1, 0),
    ]


def test_accepts_empty_input_and_its_own_output(spark):
    assert drop_repeated_lines(drop_repeated_lines(make_documents(spark, []))).isEmpty()


def test_repeated_lines_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.repeated_lines(spark, small_dir),
        small_dir,
        expected_sql.TEXTS_WITHOUT_REPEATED_LINES,
    )
