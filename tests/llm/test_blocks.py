"""Tests for array serialization, sharded request/response exchange and batching. These do not require Spark."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstar.llm.arrays import distinct_rows, mix64
from tillstar.llm.blocks import (
    Exchange,
    rebatch_by_bytes,
    pack,
    build_responses,
    unpack,
)

fast_settings = settings(max_examples=100, deadline=None, database=None)


def test_pack_unpack_round_trip():
    arrays = [
        np.array([-1, 0, 2**62]),
        np.zeros(3, np.uint8),
        np.zeros(0),
        np.array([0.1, -np.inf]),
        np.arange(9)[::2],
    ]
    for array, unpacked in zip(arrays, unpack(pa.scalar(pack(*arrays))), strict=True):
        assert unpacked.dtype == array.dtype and unpacked.tolist() == array.tolist()


@fast_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**31, 2**62])] * 3), max_size=30))
def test_distinct_rows_handles_columns_of_any_bit_width(rows):
    unique_indices, inverse = distinct_rows(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert [rows[index] for index in unique_indices] == sorted(set(rows))
    assert [rows[unique_indices[index]] for index in inverse] == rows


@fast_settings
@given(st.lists(st.integers(0, 9), max_size=40))
def test_distinct_rows_handles_low_cardinality_column(values):
    unique_indices, inverse = distinct_rows(np.array(values, np.int32))
    assert [values[index] for index in unique_indices] == sorted(set(values))
    assert [values[unique_indices[index]] for index in inverse] == values


def test_exchange_returns_responses_in_request_order():
    keys = np.random.default_rng(1).permutation(1000).astype(np.uint64)
    exchange = Exchange(shards=300)
    requests = pa.Table.from_batches([exchange.cells(7, mix64(keys), keys)])
    responses = [
        build_responses(
            requests.slice(index, 1), lambda request_keys: [request_keys + 1]
        )
        for index in reversed(range(len(requests)))
    ]
    assert (
        exchange.in_order(mix64(keys), pa.concat_tables(responses))[0] == keys + 1
    ).all()


@fast_settings
@given(st.lists(st.lists(st.integers(0, 900), max_size=9), max_size=5))
def test_rebatching_preserves_rows_and_bounds_batch_size(input_lengths):
    input_batches = [
        pa.record_batch({"text": pa.array(["x" * n for n in lengths], pa.string())})
        for lengths in input_lengths
    ]
    output_lengths = [
        [len(text) for text in batch["text"].to_pylist()]
        for batch in rebatch_by_bytes(input_batches, 500)
    ]
    assert sum(output_lengths, []) == sum(input_lengths, []) and all(
        lengths and sum(lengths[:-1]) < 500 for lengths in output_lengths
    )
