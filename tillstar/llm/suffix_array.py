"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest-common-prefix (PLCP) array.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction" (2011), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). Input text must be an array
of positive symbols terminated by a single 0 sentinel.
"""

import numpy as np

from tillstar.llm.arrays import change_mask

PENDING = -1
# For runs of finalized entries shorter than this, a scalar loop is faster than vectorized operations.
SHORT_RUN_LENGTH = 24
COMPARISON_BATCH_SIZE = 1 << 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _is_s_type(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    initial_order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = initial_order[is_lms[initial_order]]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[build_suffix_array(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def build_plcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in suffix array `order`, indexed by text position.

    If both suffixes are preceded by the same symbol, the value is the previous position's minus one,
    so only the remaining (irreducible) positions are compared.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    irreducible = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    match_ends = np.zeros(len(text), np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text,
        irreducible,
        predecessors[irreducible],
        np.full(len(irreducible), len(text)),
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(text), dtype=np.int32)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which sort before the next suffix. Ties use the next differing symbol."""
    run_starts = np.flatnonzero(change_mask(text))
    symbols = text[run_starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True),
        np.diff(run_starts, append=len(text)),
    )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the sorted leftmost S-type (LMS) suffixes."""
    counts = np.bincount(text)
    bucket_ends = np.cumsum(counts)
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(counts))
    slot_counts = np.column_stack([l_type_counts, counts - l_type_counts]).ravel()
    is_l_type_slot = np.repeat(np.tile([True, False], len(counts)), slot_counts)
    prev_symbols = np.roll(text, 1).astype(np.int32)
    prev_is_s_type = np.roll(is_s_type, 1)

    # Unused slots hold suffix 0, from which nothing is induced.
    order = np.where(is_l_type_slot, np.int32(PENDING), np.int32(0))
    symbols = text[sorted_lms]
    order[
        (bucket_ends - np.cumsum(np.bincount(symbols, minlength=len(counts))))[symbols]
        + np.arange(len(sorted_lms))
    ] = sorted_lms
    _induce_pass(
        order, bucket_ends - counts, np.where(prev_is_s_type, -1, prev_symbols)
    )

    # Run the right-to-left pass as a left-to-right pass over the reversed array.
    reversed_order = np.where(is_l_type_slot, order, np.int32(PENDING))[::-1].copy()
    reversed_order[-1], prev_is_s_type[0] = len(text) - 1, False
    _induce_pass(
        reversed_order,
        len(text) - bucket_ends,
        np.where(prev_is_s_type, prev_symbols, -1),
    )
    return reversed_order[::-1]


def _induce_pass(
    order: np.ndarray, bucket_heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan `order` and write each suffix's predecessor in the text to the next free slot of its bucket, if any.

    Entries before the first pending slot are final and cannot change during the scan, so they form one batch.
    """
    slots = memoryview(order)
    next_free = memoryview(bucket_heads)
    buckets = memoryview(prev_buckets)
    pos, lookahead = 0, 1024
    while pos < len(order):
        batch = order[pos : pos + lookahead]
        min_idx = int(batch.argmin())
        if slots[pos + min_idx] == PENDING:
            batch = batch[:min_idx]
        if len(batch) < SHORT_RUN_LENGTH:
            for suffix in slots[pos : pos + 8 * SHORT_RUN_LENGTH]:
                if (bucket := buckets[suffix]) >= 0:
                    slots[next_free[bucket]] = suffix - 1
                    next_free[bucket] += 1
            pos, lookahead = pos + 8 * SHORT_RUN_LENGTH, 1024
            continue
        pos = pos + len(batch)
        lookahead = 1024 + 2 * len(batch)
        target_buckets = prev_buckets.take(batch)
        source_idx = (target_buckets >= 0).nonzero()[0]
        keys = target_buckets.take(source_idx).astype(np.int64) << 32 | source_idx
        keys.sort()
        target_buckets = keys >> 32
        target_slots = (
            bucket_heads.take(target_buckets)
            + np.arange(len(keys))
            - target_buckets.searchsorted(target_buckets)
        )
        order[target_slots] = batch.take(keys & 0xFFFFFFFF) - 1
        np.add.at(bucket_heads, target_buckets, 1)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the dense rank of each LMS substring."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[sorted_lms]
    same_length_idx = np.flatnonzero(~change_mask(lengths))
    is_new_rank = np.ones(len(sorted_lms), bool)
    is_new_rank[same_length_idx] = (
        _common_prefix_lengths(
            text,
            sorted_lms[same_length_idx - 1],
            sorted_lms[same_length_idx],
            lengths[same_length_idx],
        )
        < lengths[same_length_idx]
    )
    by_position[sorted_lms] = np.cumsum(is_new_rank) - 1
    return by_position[lms_positions]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at `limits`. Steps widen as pairs finish."""
    lengths = limits.copy()
    active_pairs = np.arange(len(left))
    depth = 0
    while len(active_pairs):
        offsets = (
            depth
            + np.arange(max(1, min(depth, COMPARISON_BATCH_SIZE // len(active_pairs))))[
                :, None
            ]
        )
        mismatches = text.take(left + offsets, mode="clip") != text.take(
            right + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=0)
        lengths[active_pairs[has_mismatch]] = depth + (
            mismatches[:, has_mismatch].argmax(axis=0) if len(offsets) > 1 else 0
        )
        depth += len(offsets)
        remaining = np.flatnonzero(~has_mismatch & (limits.take(active_pairs) > depth))
        active_pairs = active_pairs.take(remaining)
        left = left.take(remaining)
        right = right.take(remaining)
    return np.minimum(lengths, limits)
