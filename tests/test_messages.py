"""Tests for message encoding and decoding. The malformed payloads are synthetic."""

import json
from decimal import Decimal

import pytest

from tests.support import messages, query, collect_sorted_rows
from tillstar.audits.messages import detect_schema_drift
from tillstar.model import EVENT_FIELDS
from tillstar.operators.messages import decode, encode, parse_messages
from tillstar.plans.publish import json_encode
from tillstar.sources.tables import read_table

NON_OBJECT_PAYLOADS = [
    b" ",
    b"ping",
    b"null",
    b"12",
    b'"a"',
    b"[]",
    b"[{}]",
    b"{bad",
    b'{"id": 1',
    b"{'id': 1}",
    b'{"id": 1,}',
]
NON_OBJECT_PAYLOADS += [
    b"{} x",
    b"{} {}",
    b"{},{}",
    b"{}]}",
    b'{}],"x":[1',
    b'{"x": NaN}',
    b'{"id": 01}',
    b'{"x": "\xff"}',
]
NON_OBJECT_PAYLOADS += [
    b'{"store_name": "a\n}',
    b'{"store_name": "\\x"}',
    b'{"x": "a\tb"}',
    b"\xef\xbb\xbf{}",
    b"{} // note",
]
NON_OBJECT_PAYLOADS += [
    b'{"id":1}],"items":[{"id":2}',
    b'{"id":1},{"__end_of_message":true}]} junk',
    b"{},{}]}",
]
INVALID_FIELD_CASES = {
    b'{"id": "12"}': "id",
    b'{"id": 3.0}': "id",
    b'{"id": 1e3}': "id",
    b'{"id": true}': "id",
    b'{"id": ""}': "id",
    b'{"id": [1]}': "id",
    b'{"id": 9223372036854775808}': "id",
    b'{"product_price": "1.5", "customer_age": 2147483648}': "customer_age",
    b'{"product_price": "1.5"}': "product_price",
    b'{"product_price": 1e999}': "product_price",
    b'{"product_rating": 99.95}': "product_rating",
    b'{"product_weight": {}}': "product_weight",
}


def test_parse_messages_reports_rejection_reasons(spark):
    expected = dict.fromkeys([None, b""], ("empty", None)) | dict.fromkeys(
        NON_OBJECT_PAYLOADS, ("not_object", None)
    )
    expected |= {
        payload: ("bad_field", field) for payload, field in INVALID_FIELD_CASES.items()
    }
    expected |= dict.fromkeys(
        [b"{}", b' \r\n{"ID": "x", "error": 1, "a": {"id": "x"}, "id": null}\t'],
        (None, None),
    )
    expected[b'{"id":3,"__end_of_message":"x"}'] = (None, None)
    actual = (
        parse_messages(messages(spark, expected))
        .select("payload", "reason", "field_name")
        .collect()
    )
    assert {row.payload: (row.reason, row.field_name) for row in actual} == expected


def test_schema_drift_counts_messages_with_duplicate_nested_keys(spark):
    drift_df = detect_schema_drift(
        messages(spark, [b'{"id":4,"meta":{"a":1,"a":2}}', b'{"id":null}'])
    ).filter("present > 0")
    assert collect_sorted_rows(
        drift_df, "key_name", "present", "null_values", "absent"
    ) == [("id", 2, 1, 0), ("meta", 1, 0, 1)]


def test_values_are_unescaped_and_rounded_but_not_cleaned(spark):
    payload = rb'{"id": -0, "store_name": " \ud83d\udc08\n", "product_price": -1.005, "product_rating": 45e-1}'
    decoded_df = decode(messages(spark, [payload]))
    assert collect_sorted_rows(
        decoded_df, "id", "store_name", "product_price", "product_rating", "store_city"
    ) == [(0, " 🐈\n", Decimal("-1.01"), Decimal("4.5"), None)]


def test_encode_decode_round_trip(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, "sale_events")
    assert collect_sorted_rows(decode(encode(events_df))) == collect_sorted_rows(
        events_df
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_json_encode_preserves_field_order_and_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    payloads = dict(json_encode(spark, data_dir).collect())
    expected = query(
        data_dir, f"SELECT seq, {', '.join(EVENT_FIELDS)} FROM sale_events"
    )
    assert len(payloads) == len(expected)
    for seq, *values in expected:
        assert list(json.loads(payloads[seq], parse_float=Decimal).items()) == list(
            zip(EVENT_FIELDS, values)
        )
        assert payloads[seq].isascii() == all(str(value).isascii() for value in values)
