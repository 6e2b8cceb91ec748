"""Vectorised NumPy and Arrow helpers for processing a block of documents within a task."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def ngram_hashes(values: np.ndarray, n: int, covered: int = 1) -> np.ndarray:
    """Hash every n-gram, given values that each already represent `covered` consecutive symbols."""
    while covered < n:
        step = min(covered, n - covered)
        values = mix64(values[:-step]) + values[step:]
        covered += step
    return mix64(values)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment (the exclusive prefix sum of `lengths`)."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - segment_offsets(lengths), lengths
    )


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def distinct_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in sorted order, and the inverse indexes. Columns must be non-negative."""
    key = columns[0].astype(np.uint64, copy=False)
    for column in columns[1:]:
        if _max_bit_length(key) + _max_bit_length(column) > 64:
            key = distinct_rows(key)[1].astype(np.uint64)
            column = distinct_rows(column)[1]
        key = key << np.uint64(_max_bit_length(column)) | column.astype(
            np.uint64, copy=False
        )
    key_bits = _max_bit_length(key)
    index_bits = len(key).bit_length()
    if key_bits <= index_bits:
        # The key range is at most about the row count, so use a direct-address table instead of sorting.
        row_by_key = np.full(1 << key_bits, -1)
        row_by_key[key.view(np.int64)] = np.arange(len(key))
        return (
            row_by_key[row_by_key >= 0],
            (np.cumsum(row_by_key >= 0) - 1)[key.view(np.int64)],
        )
    if key_bits + index_bits <= 64:
        # np.sort is three times as fast as np.argsort, so pack the row index into the low bits.
        packed = np.sort(
            key << np.uint64(index_bits) | np.arange(len(key), dtype=np.uint64)
        )
        order = (packed & np.uint64((1 << index_bits) - 1)).view(np.int64)
        is_first = change_mask(packed >> index_bits)
    else:
        order = np.argsort(key)
        is_first = change_mask(key[order])
    inverse = np.empty(len(key), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def sort_segments(values: np.ndarray, lengths: np.ndarray) -> None:
    """Sort each contiguous segment in place."""
    for start, end in zip(
        segment_offsets(lengths).tolist(), np.cumsum(lengths).tolist()
    ):
        values[start:end].sort()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace; return the word count per text, each word's vocabulary index and the vocabulary."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    words = parts.values.filter(is_word).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(parts).filter(is_word).to_numpy(), minlength=len(texts)
    )
    return lengths, words.indices.to_numpy(), words.dictionary


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit SipHash of each string, deterministic across machines."""
    return pd.util.hash_array(
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
