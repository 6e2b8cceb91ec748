"""Tests for the quality classifier's FTRL update rule and its accuracy on held-out documents."""

import math
import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    read_rows,
    collect_results,
)
from tests.support import table
from tillstar.llm import classifier, jobs

LABEL_SCHEMA = "doc_id bigint, label int"


def test_ftrl_without_regularization_matches_adagrad():
    ftrl = classifier.FtrlParams(alpha=0.5, beta=1, l1=0, l2=0)
    state = np.zeros((2, 1))
    weight = squared_gradient_sum = 0
    for value, label in [(1, 1), (2, 0), (0.5, 1), (1, 1)]:
        ftrl.learn(state, np.array([0]), np.array([value]), label)
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        squared_gradient_sum += gradient**2
        weight -= 0.5 / (1 + math.sqrt(squared_gradient_sum)) * gradient
        assert ftrl.weights(*state) == pytest.approx([weight])
    assert classifier.FtrlParams(l1=10).weights(*state) == [0]


def test_sharded_training_learns_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(classifier, "EXAMPLES_PER_SHARD", 100)
    rng = random.Random(1)
    rows = [
        (n, f"{random_text(rng, 5)} {['dog bites man', 'man bites dog'][n % 2]}")
        for n in range(400)
    ]
    rows += [(500, random_text(rng, 300_000)), *EDGE_CASE_ROWS]
    labels = table(
        spark,
        LABEL_SCHEMA,
        [(n, n % 2) for n in range(300)]
        + [(1, 0), (2, None), (None, 1), (999, 1), (903, 1)],
    )
    weights = classifier.train(
        make_documents(spark, rows), labels, max_examples=250, epochs=2
    )
    assert (
        weights
        == classifier.train(
            make_documents(spark, rows[::-1]).repartition(3), labels, 250, epochs=2
        )
    ).all()
    results = collect_results(
        classifier.score(make_documents(spark, rows), weights), rows, "score"
    )
    assert all((results[n][0] > 0.5) == n % 2 for n in range(300, 400))
    assert results[900] == results[901] and all(
        0 < score < 1 for (score,) in results.values()
    )


def test_empty_training_set_gives_neutral_scores(spark):
    weights = classifier.train(
        make_documents(spark, []), table(spark, LABEL_SCHEMA, []), epochs=1
    )
    assert set(
        collect_results(
            classifier.score(make_documents(spark, EDGE_CASE_ROWS), weights),
            EDGE_CASE_ROWS,
            "score",
        ).values()
    ) == {(0.5,)}
    assert classifier.score(make_documents(spark, []), weights).isEmpty()


def test_quality_scores_job_is_accurate_on_held_out_documents(spark, small_dir):
    all_labels = read_rows(small_dir, "SELECT doc_id, quality FROM labels")
    held_out_labels = {
        doc_id: label
        for doc_id, label in all_labels
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    predictions = [
        row
        for row in jobs.quality_scores(spark, small_dir).collect()
        if row.doc_id in held_out_labels
    ]
    assert len(predictions) == len(held_out_labels) and all(
        row.held_out for row in predictions
    )
    assert (
        np.mean([row.predicted == held_out_labels[row.doc_id] for row in predictions])
        >= 0.97
    )
