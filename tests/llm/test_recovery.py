"""Tests that job results are unaffected by repeated loss of all shuffle output, as happens on executor failure."""

import pytest

from tests.support import losing_shuffles, collect_sorted_rows
from tillstar.llm import jobs

JOBS = [
    jobs.repeated_strings,
    jobs.repeated_lines,
    jobs.source_mix,
    jobs.language_model_scores,
    jobs.page_articles,
    jobs.rule_verdicts,
    jobs.secret_spans,
    jobs.quality_scores,
    jobs.near_duplicate_classes,
    jobs.benchmark_overlap,
]


def up_to_rounding(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_recovers_from_lost_shuffle_output(spark, small_dir, job):
    expected = [
        tuple(map(up_to_rounding, row))
        for row in collect_sorted_rows(job(spark, small_dir))
    ]
    with losing_shuffles(spark):
        assert collect_sorted_rows(job(spark, small_dir)) == expected
