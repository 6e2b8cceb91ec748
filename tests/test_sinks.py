"""Tests that both star schema sinks provide the same guarantees for overlapping, late and replayed loads."""

from dataclasses import replace

import pytest

from tests.support import events, collect_sorted_rows, settings
from tillstar.model import FACT, SELLER, STORE
from tillstar.plans.loading import load_events
from tillstar.sinks import parquet_table
from tillstar.sinks.loads import Load

TABLES = (SELLER, STORE, FACT)


def make_seller_events(spark, *rows):
    return events(
        spark,
        *(
            dict(zip(["seq", "sale_seller_id", "seller_email", "seller_country"], row))
            for row in rows
        ),
    )


def test_small_folders_are_compacted_without_affecting_readers(
    spark, work, monkeypatch
):
    monkeypatch.setattr(parquet_table, "MERGE_WIDTH", 2)
    table = work.table("numbers", "id bigint")
    table.append(spark.range(1), Load("counter", 0))
    snapshot_df = table.read()
    for i in range(1, 9):
        table.append(spark.range(i, i + 1), Load("counter", i))
    table.append(spark.range(1), Load("counter", 0))
    assert collect_sorted_rows(table.read()) == [(i,) for i in range(9)]
    assert len(table.folders()) <= 4
    assert collect_sorted_rows(snapshot_df) == [(0,)]


def test_compacting_small_folders_does_not_rewrite_large_folder(
    spark, work, monkeypatch
):
    monkeypatch.setattr(parquet_table, "MERGE_WIDTH", 2)
    table = work.table("numbers", "id bigint")
    table.append(spark.range(400_000).selectExpr("xxhash64(id) AS id"), Load.new())
    [large_folder] = table.folders()
    for _ in range(3):
        table.append(spark.range(1), Load.new())
    assert large_folder in table.folders() and len(table.folders()) == 3


def test_compaction_preserves_rows_and_reports_unused_folders(spark, work):
    for batch_df in (
        make_seller_events(spark, (2, 1, None, "ES")),
        make_seller_events(spark, (1, 1, None, "FR")),
    ):
        load_events(batch_df, work.star, work.quarantine, Load.new(), (SELLER,))
    folders_before = work.star.table(SELLER).folders()
    work.star.compact()
    assert collect_sorted_rows(
        work.star.read(SELLER), "seller_id", "seller_country"
    ) == [(1, "ES")]
    assert [
        path.partition("dim_seller/")[2] for path in work.star.unused_folders()
    ] == sorted(folders_before)
