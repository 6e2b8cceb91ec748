"""Tests that schema evolution adds new JSON fields to the star schema without dropping fields or sales."""

import json
from collections import Counter
from decimal import Decimal

from tests.support import assert_matches, messages, query, collect_sorted_rows
from tillstar.functions.expected_sql import DECODED_TOPIC, decode_topic_sql
from tillstar.model import EVENT_FIELDS, FACT, STORE
from tillstar.plans.evolution import (
    get_added_columns,
    make_evolving_loader,
    star_schema_evolution,
    stream_schema_evolution,
    evolve_and_backfill,
)
from tillstar.plans.loading import load_messages
from tillstar.sinks.loads import Load
from tillstar.sinks.parquet_star import ParquetStar
from tillstar.streaming.expected_sql import STORED_STAR_WITH_TOPIC


def make_json_messages(spark, first_seq, *payloads):
    return messages(
        spark, [json.dumps(payload).encode() for payload in payloads], first_seq
    )


def test_backfilled_columns_persist_across_regular_loads_reopening_and_compaction(
    spark, work
):
    retained_messages_df = make_json_messages(
        spark,
        1,
        {"store_name": "A", "store_floors": 1, "coupon": "X", "tip": 1},
        {"store_name": "A", "store_floors": 2, "Store_City": "misspelt", "tip": 0.5},
        {"store_name": "B", "coupon": {"code": 1}, "never": None},
    )
    load_messages(
        retained_messages_df, work.star, work.quarantine, Load.new(), (STORE, FACT)
    )
    evolve_and_backfill(work.star, retained_messages_df)
    evolve_and_backfill(work.star, retained_messages_df)
    star = ParquetStar(spark, work.path("star"))
    load_messages(
        make_json_messages(spark, 4, {"store_name": "C"}),
        star,
        work.quarantine,
        Load.new(),
        (STORE, FACT),
    )
    star.compact()
    assert get_added_columns(star) == {
        "coupon": "string",
        "store_floors": "bigint",
        "tip": "decimal(38,18)",
    }
    assert collect_sorted_rows(star.read(STORE), "store_name", "store_floors") == [
        ("A", 2),
        ("B", None),
        ("C", None),
    ]
    assert collect_sorted_rows(
        star.read(FACT, with_seq=True), "seq", "coupon", "tip", "other_fields"
    ) == [
        (1, "X", 1, None),
        (2, None, Decimal("0.5"), '{"Store_City":"misspelt"}'),
        (3, '{"code":1}', None, '{"never":null}'),
        (4, None, None, None),
    ]


def test_type_change_widens_column_without_data_loss(spark, work):
    load_batch = make_evolving_loader(work.star, work.quarantine)
    for batch_id, tips in enumerate([(2**53 + 1, 0), (0.5,), ("generous",)]):
        load_batch(
            make_json_messages(spark, 10 * batch_id, *({"tip": tip} for tip in tips)),
            Load("stream", batch_id),
        )
    assert collect_sorted_rows(work.star.read(FACT), "tip") == [
        ("0",),
        ("0.5",),
        (str(2**53 + 1),),
        ("generous",),
    ]


def test_keys_over_column_limit_or_with_invalid_names_go_to_other_fields(spark, work):
    fields = {f"key_{i:03d}": i for i in range(150)}
    fields |= {"couponCode": "X", "gift-wrap": True, "seq": 9, "a.b": [1], "k" * 70: 1}
    batch_df = make_json_messages(
        spark, 1, fields | {"reason": "gift"}, {"reason": "none"}
    ).union(messages(spark, [b'{"Meta": {"a": 1, "a": 2}}'], 3))
    make_evolving_loader(work.star, work.quarantine, max_columns=3)(
        batch_df, Load.new()
    )
    sale, _, duplicate_key_sale = (
        work.star.read(FACT, with_seq=True).orderBy("seq").collect()
    )
    assert sale.reason == "gift" and "Meta" in json.loads(
        duplicate_key_sale.other_fields
    )
    assert (
        json.loads(sale.other_fields)
        | {"key_000": sale.key_000, "key_001": sale.key_001}
        == fields
    )


def test_schema_evolution_preserves_stored_rows(spark, small_dir):
    columns_df = star_schema_evolution(spark, small_dir)
    row_counts_sql = f"SELECT table_name, count(*) AS row_count FROM ({STORED_STAR_WITH_TOPIC}) GROUP BY ALL"
    assert_matches(
        columns_df.select("table_name", "row_count").distinct(),
        small_dir,
        row_counts_sql,
    )
    coupon_count_sql = f"""
        WITH {DECODED_TOPIC}
        SELECT 'fact_sales' AS table_name, count(body ->> 'coupon_code') AS filled_rows
        FROM messages WHERE reason IS NULL"""
    added_df = columns_df.filter("added AND column_name = 'coupon_code'")
    assert_matches(
        added_df.select("table_name", "filled_rows"), small_dir, coupon_count_sql
    )


def test_star_captures_all_keys_from_topic_with_schema_drift(spark, small_dir):
    bodies = query(
        small_dir,
        f"WITH {decode_topic_sql('drifted_messages')} SELECT body FROM messages WHERE reason IS NULL",
    )
    extra_fields = [
        entry
        for (body,) in bodies
        for entry in json.loads(body).items()
        if entry[0] not in EVENT_FIELDS
    ]
    non_null_counts = Counter(key for key, value in extra_fields if value is not None)
    added_columns = (
        stream_schema_evolution(spark, small_dir)
        .filter("added AND column_name != 'other_fields'")
        .collect()
    )
    keys = {row.column_name.removeprefix("other_fields:") for row in added_columns}
    assert keys == {key for key, _ in extra_fields}
    for row in added_columns:
        if row.table_name == FACT.name and row.filled_rows:
            key = row.column_name.removeprefix("other_fields:")
            assert (row.filled_rows, row.row_count) == (
                non_null_counts[key],
                len(bodies),
            )
