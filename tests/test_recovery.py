"""Tests that results are unaffected by repeated loss of all shuffle output, as happens on executor failure."""

import time

import pytest

from tests.support import losing_shuffles


def test_shuffle_loss_triggers_task_recomputation(spark):
    task_attempts = spark.sparkContext.accumulator(0)

    def count_and_delay(batches):
        task_attempts.add(1)
        time.sleep(0.2)
        yield from batches

    df = spark.range(100, numPartitions=2)
    for num_partitions in (3, 4, 5):
        df = df.mapInArrow(count_and_delay, "id bigint").repartition(
            num_partitions, "id"
        )
    with losing_shuffles(spark):
        assert len(df.collect()) == 100
    assert task_attempts.value > 2 + 3 + 4
