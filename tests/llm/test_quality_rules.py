"""Tests for quality metrics, the binomial bound, and the false rejection guarantee on held-out documents."""

import math
import random
from fractions import Fraction

from pyspark.sql.functions import col, expr

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents,
    read_rows,
    collect_results,
)
from tests.support import get_executed_plan, collect_sorted_rows, table
from tillstar.llm import expected_sql, jobs
from tillstar.llm.quality_rules import (
    max_allowed_rejections,
    apply_cutoffs,
    calibrate_cutoffs,
    add_quality_metrics,
)
from tillstar.runtime import materialized

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id bigint, quality int"


def test_metrics_for_edge_case_and_repetitive_texts(spark):
    distinct_words = " ".join(map(str, range(40)))
    rows = [
        (1, "a " * 100_000),
        (2, f"a b c d e {distinct_words} a b c d e"),
        (3, "x#\n \n \nx#\nx# \n🐈<"),
        *EDGE_CASE_ROWS,
    ]
    metrics_df = add_quality_metrics(make_documents(spark, rows))
    actual = collect_results(metrics_df, rows, *COUNT_COLUMNS)
    assert [actual[doc_id] for doc_id in (1, 2, 3, 900, 902)] == [
        (100_000, 100_000, 0, 0, 100_000, True),
        (50, 80, 0, 0, 10, False),
        (4, 8, 4, 1, 0, True),
        (0, 0, 0, 0, 0, True),
        (0, 0, 0, 0, 0, True),
    ]
    assert "Python" not in get_executed_plan(metrics_df)


def test_max_allowed_rejections_matches_exact_binomial_bound(spark):
    def compute_exact_bound(trials: int) -> int:
        cdf = 0
        for k in range(trials + 1):
            cdf += (
                math.comb(trials, k)
                * Fraction(1, 20) ** k
                * Fraction(19, 20) ** (trials - k)
            )
            if cdf > Fraction(1, 80):
                return k - 1

    sample_sizes = [0, 1, 85, 86, 125, 126, 1000, 20_000]
    bounds_df = table(spark, "n bigint", [(n,) for n in sample_sizes]).select(
        "n", max_allowed_rejections(col("n"), 0.05, 1 / 80)
    )
    assert dict(bounds_df.collect()) == {
        n: compute_exact_bound(n) for n in sample_sizes
    }


def test_cutoffs_are_relaxed_to_meet_false_rejection_limit(spark, as_if_large):
    """In the prose stratum, the classes overlap so much that the minimum-error cutoff would reject 20% of good documents."""
    rng = random.Random(4)

    def make_row(doc_id: int) -> tuple:
        stratum = "rare" if doc_id % 100 == 0 else ["prose", None][doc_id % 2]
        is_good = rng.random() < 0.5
        n_words = rng.randint(100, 300)
        symbol_fraction = (
            rng.gauss(0.2 if is_good else 0.3, 0.06)
            if stratum
            else rng.gauss(0.5 if is_good else 0.9, 0.03)
        )
        text = " ".join(
            f"{i:03d}" + ("###" if i < symbol_fraction * n_words else "abc")
            for i in range(n_words)
        )
        return doc_id, text, stratum, is_good

    rows = [make_row(doc_id) for doc_id in range(6000)]
    metrics_df = materialized(
        add_quality_metrics(
            table(spark, "doc_id bigint, text string, kind string, good boolean", rows)
        )
    )
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(is_good)) for doc_id, *_, is_good in rows[:3000]]
        + [(1, None), (None, 1)],
    )
    cutoffs_df = calibrate_cutoffs(metrics_df, labels_df, "kind")
    assert {
        row.stratum for row in cutoffs_df.filter("n_rejected <= n_allowed").collect()
    } == {"prose", None}
    holdout_groups = (
        apply_cutoffs(metrics_df, cutoffs_df, "kind")
        .filter("doc_id >= 3000")
        .groupBy("kind", "good")
    )
    rejection_rates = {
        row[:2]: row[2]
        for row in holdout_groups.agg(expr("avg(int(NOT kept))")).collect()
    }
    assert (
        rejection_rates["prose", True] <= 0.05
        and rejection_rates["prose", False] > 0.15
    )
    assert rejection_rates[None, True] == 0 and rejection_rates[None, False] == 1
    assert rejection_rates["rare", True] == rejection_rates["rare", False] == 0


def test_small_strata_are_pooled_for_calibration(spark):
    def make_row(doc_id: int) -> tuple:
        is_good = doc_id % 7 > 1
        stratum = "large" if doc_id % 2 else [None, *"bcdef"][doc_id // 2 % 6]
        return (
            doc_id,
            " ".join(f"{i}{'abc' if is_good else '###'}" for i in range(10 + doc_id)),
            stratum,
            is_good,
        )

    rows = [make_row(doc_id) for doc_id in range(800)]
    metrics_df = materialized(
        add_quality_metrics(
            table(spark, "doc_id bigint, text string, kind string, good boolean", rows)
        )
    )
    labels_df = metrics_df.selectExpr("doc_id", "int(good) AS quality")
    assert collect_sorted_rows(
        calibrate_cutoffs(metrics_df, labels_df, "kind"), "stratum", "pooled"
    ) == [("large", False)]
    cutoffs_df = calibrate_cutoffs(metrics_df, labels_df, "kind", pool_below=50)
    assert collect_sorted_rows(cutoffs_df, "stratum", "pooled") == [
        *((kind, True) for kind in [None, *"bcdef"]),
        ("large", False),
    ]
    assert (
        apply_cutoffs(metrics_df, cutoffs_df, "kind").filter("kept != good").isEmpty()
    )


def test_only_base_rules_apply_without_labels(spark):
    for rows in ([], EDGE_CASE_ROWS):
        metrics_df = add_quality_metrics(make_documents(spark, rows))
        verdicts_df = apply_cutoffs(
            metrics_df,
            calibrate_cutoffs(metrics_df, table(spark, LABEL_SCHEMA, []), "key"),
            "key",
        )
        assert all(
            kept != failed
            for kept, failed in collect_results(
                verdicts_df, rows, "kept", "base_failed"
            ).values()
        )


def test_rule_verdicts_job_on_realistic_documents(spark, small_dir):
    verdicts_df = jobs.rule_verdicts(spark, small_dir)
    assert_matches_sql(verdicts_df.drop("kept"), small_dir, expected_sql.QUALITY_COUNTS)
    labels = dict(read_rows(small_dir, "SELECT doc_id, quality FROM labels"))
    rejected_labels = [
        labels.get(row.doc_id)
        for row in verdicts_df.filter("NOT kept AND NOT base_failed").collect()
    ]
    assert rejected_labels.count(0) > 10 and rejected_labels.count(1) <= 0.05 * sum(
        labels.values()
    )
