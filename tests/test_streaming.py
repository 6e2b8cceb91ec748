"""Tests that streaming results are unaffected by micro-batch boundaries and crashes."""

import time
from collections.abc import Callable

import pytest

from tests.support import assert_matches, events, messages, query
from tillstar.model import STAR_TABLES
from tillstar.streaming import alerts, expected_sql, totals
from tillstar.streaming.facts import distinct_facts
from tillstar.streaming.flushing import stream_buffered_flush
from tillstar.streaming.freshness import stream_freshness_report
from tillstar.streaming.runner import drain

JOBS = {
    totals.daily_store_revenue: expected_sql.DAILY_STORE_REVENUE,
    totals.customer_sessions: expected_sql.CUSTOMER_SESSIONS,
    alerts.new_keys: expected_sql.NEW_KEYS,
    alerts.price_jumps: expected_sql.PRICE_CHANGES,
    alerts.double_charges: expected_sql.DOUBLE_CHARGES,
    distinct_facts: expected_sql.DISTINCT_FACTS,
}


def wait_until(predicate: Callable[[], object], timeout_seconds: float = 60) -> bool:
    deadline = time.monotonic() + timeout_seconds
    while not predicate() and time.monotonic() < deadline:
        time.sleep(0.2)
    return bool(predicate())


def test_buffered_flush_preserves_facts(spark, small_dir):
    assert_matches(
        stream_buffered_flush(spark, small_dir).drop("flush_no"),
        small_dir,
        expected_sql.FLUSHED_FACTS,
    )


def test_freshness_report_lag_drops_to_zero(spark, small_dir):
    report = stream_freshness_report(spark, small_dir).collect()
    [(total_messages,)] = query(small_dir, "SELECT count(*) FROM topic_messages")
    assert sorted(row[:2] for row in report) == sorted(
        (sample, table.name) for sample in (1, 2, 3) for table in STAR_TABLES
    )
    assert all(
        row.loaded_messages + row.lag_messages == total_messages
        for row in report
        if row.sample_no > 1
    )
    assert all((row.lag_messages > 0) == (row.lag_seconds > 0) for row in report)
    assert not any(row.lag_messages for row in report if row.sample_no == 3)
