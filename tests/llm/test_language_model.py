"""Tests for the Katz backoff model against a recursive reference implementation, including normalization."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    LOWER,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents,
    in_order,
    collect_results,
    split_words,
)
from tillstar.llm import expected_sql, jobs
from tillstar.llm.language_model import KatzModel, good_turing

START, END, UNKNOWN = "<s>", "</s>", "<unk>"


class ReferenceKatzModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.vocabulary = {
            END,
            *(word for text in texts for word in split_words(text.translate(LOWER))),
        }
        for context, word in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.followers[context[start:]][word] += 1
        self.discounts = [
            good_turing(
                Counter(
                    c
                    for history, counts in self.followers.items()
                    if len(history) == n
                    for c in counts.values()
                )
            )
            for n in range(order)
        ]
        count_of_counts = Counter(self.followers[()].values())
        self.unseen = [UNKNOWN] * (
            count_of_counts[1]
            * (count_of_counts[1] - 1)
            // (2 * (count_of_counts[2] + 1))
        )
        self.probability = cache(self._probability)

    def grams(self, text: str) -> list[tuple[tuple, str]]:
        words = [
            word if word in self.vocabulary else UNKNOWN
            for word in split_words(text.translate(LOWER))
        ]
        tokens = [START] * (self.order - 1) + words + [END]
        return [
            (tuple(tokens[i : i + self.order - 1]), tokens[i + self.order - 1])
            for i in range(len(words) + 1)
        ]

    def score(self, text: str) -> float:
        return sum(math.log10(self.probability(*ngram)) for ngram in self.grams(text))

    def _probability(self, context: tuple, word: str) -> float:
        if not (counts := self.followers.get(context)):
            return self.probability(context[1:], word)
        total = counts.total() + (min(counts.values()) > 5)
        probs = {
            token: (c if c > 5 else self.discounts[len(context)][c]) / total
            for token, c in counts.items()
        }
        if word in counts or not context:
            return probs.get(word, (1 - sum(probs.values())) / len(self.unseen))
        lower_order_mass = 1 - sum(
            self.probability(context[1:], token) for token in counts
        )
        return (
            (1 - sum(probs.values()))
            / lower_order_mass
            * self.probability(context[1:], word)
        )


def test_good_turing_total_discount_equals_singleton_count():
    count_of_counts = {1: 6000, 2: 1500, 3: 700, 4: 400, 5: 260, 6: 180}
    discounted = good_turing(count_of_counts)
    assert discounted[1] == pytest.approx((2 * 1500 / 6000 - 0.18) / (1 - 0.18))
    assert sum(
        count_of_counts[count] * (count - discounted[count])
        for count in count_of_counts
    ) == pytest.approx(6000)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_normalized_reference_model(spark, work, with_relays, order):
    rng = random.Random(order)

    def generate_text() -> str:
        return " ".join(
            f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(60))
        )

    train_rows = (
        [(n, generate_text()) for n in range(60)]
        + [(n, "always the same") for n in range(60, 70)]
        + EDGE_CASE_ROWS
    )
    eval_rows = [
        *train_rows,
        *((n, generate_text()) for n in range(100, 120)),
        (200, "always never ALWAYS the " * 5_000),
    ]
    reference = ReferenceKatzModel([text or "" for _, text in train_rows], order)
    for context, _ in reference.grams("always the w1 w1 never w2"):
        assert sum(
            reference.probability(context, word)
            for word in [*reference.vocabulary, *reference.unseen]
        ) == pytest.approx(1)
    KatzModel.train(make_documents(spark, train_rows), work.path("model"), order)
    results = collect_results(
        KatzModel(spark, work.path("model")).score(make_documents(spark, eval_rows)),
        eval_rows,
        "score",
    )
    assert results == {
        doc_id: (pytest.approx(reference.score(text), rel=1e-9),)
        for doc_id, text in in_order(eval_rows).items()
    }


def test_train_and_score_trains_only_on_rows_matching_filter(spark, work):
    rng = random.Random(2)
    rows = [
        (n, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(n % 50)))
        for n in range(1, 90)
    ]
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id % 3 == 1], 2
    )
    train_filter = expr("nullif(doc_id % 3, 0) = 1")
    results = collect_results(
        KatzModel.train_and_score(
            make_documents(spark, rows), train_filter, work.path("model")
        ),
        rows,
        "score",
    )
    assert results == {
        doc_id: (pytest.approx(reference.score(text), rel=1e-9),)
        for doc_id, text in rows
    }


def test_handles_empty_training_and_scoring_input(spark, work):
    model = KatzModel.train(make_documents(spark, []), work.path("model"))
    rows = [(1, "two words")]
    results = collect_results(
        model.score(make_documents(spark, rows)),
        rows,
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert results == {1: (3, 0, 0, 0)}
    assert model.score(make_documents(spark, [])).isEmpty()


def test_language_model_job_matches_reference_sql_and_beats_unigram_baseline(
    spark, small_dir
):
    scores = jobs.language_model_scores(spark, small_dir)
    assert_matches_sql(scores.drop("score"), small_dir, expected_sql.UNIGRAM_SCORES)
    gains = dict(
        scores.groupBy("held_out")
        .agg(expr("sum(score - base_score) / sum(n_tokens)"))
        .collect()
    )
    assert gains[False] > 1 and gains[True] > 0
