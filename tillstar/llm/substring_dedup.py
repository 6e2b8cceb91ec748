"""Exact substring deduplication across a corpus, using one suffix array per shard.

A *window* is a substring of the minimum length. Text is partitioned so that equal windows always share a shard:

1. A window's *anchor* (minimizer) is its half-length substring with the lowest hash, so equal windows have equal
   anchors. Anchors are counted across the corpus; windows with a unique anchor cannot repeat and are skipped.
2. Each remaining anchor gets a partition key (`home`), derived from one of the text segments that contain it.
   Anchors in a duplicated passage mostly share a key, so the passage is shuffled as one chunk, not per window.
3. Windows whose anchor is a hot key are repartitioned in a second pass, using the whole window as the anchor.
4. Identical chunks are deduplicated before sharding. Each shard then finds equal windows with a suffix array
   (induced sorting) and longest common prefixes.

Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)

from tillstar.llm.arrays import (
    change_mask,
    distinct_rows,
    ngram_hashes,
    mix64,
    segment_offsets,
)
from tillstar.llm.blocks import (
    Arrays,
    Exchange,
    create_exchange,
    make_blocks,
    total_size,
    unpack,
    apply_responses,
)
from tillstar.llm.documents import (
    DOC_TYPE,
    join_results,
    let,
    select_texts,
    text_or_empty,
    expand_struct,
)
from tillstar.llm.suffix_array import build_plcp_array, build_suffix_array
from tillstar.runtime import get_shuffle_partitions
from tillstar.scratch import ScratchSpace

BLOCK_BYTES = 3 << 20
PIECE_BYTES = 1 << 20
SHARD_BYTES = 2 << 20
# Anchors are selected for this many windows at a time, which keeps the working set in the CPU cache.
WINDOW_BATCH_SIZE = 1 << 15
# Sentinel partition keys for unique anchors and hot anchors. All real keys are greater.
UNIQUE, CROWDED = 0, 1
CHUNK_SCHEMA = f"doc {DOC_TYPE}, start bigint, end bigint, text binary, home bigint"
SPAN_SCHEMA = f"doc {DOC_TYPE}, start bigint, end bigint"


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, crowd: int = 64
) -> DataFrame:
    """Add `kept` (deduplicated UTF-8 bytes), `removed` (maximal byte ranges), `n_bytes` and `n_removed`.

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs in an earlier document or
    earlier in the same one, including overlapping occurrences. Matches are computed on the original input and
    never cross documents. `kept` is binary because a removal may split a character. Null, empty and shorter texts
    have nothing removed, and long texts are processed in overlapping chunks. `crowd` is the occurrence count above
    which an anchor is treated as a hot key and split; it affects performance only. See the `documents` module for
    the handling of duplicate rows and column edge cases.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    anchor_partitioner = _AnchorPartitioner(
        min_bytes, anchor=(min_bytes + 1) // 2, stretch=4096, crowd=crowd
    )
    window_partitioner = _AnchorPartitioner(
        min_bytes, anchor=min_bytes, stretch=512, crowd=np.inf
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        chunks, duplicate_spans = _deduplicate_chunks(
            scratch, _pieces(docs, min_bytes), anchor_partitioner
        )
        hot_chunks, hot_duplicate_spans = _deduplicate_chunks(
            scratch, chunks.filter(col("home") == CROWDED), window_partitioner
        )
        shard_duplicate_spans = _find_duplicates_by_shard(
            chunks.filter(col("home") != CROWDED).unionByName(hot_chunks), min_bytes
        )
        spans = shard_duplicate_spans.unionByName(duplicate_spans).unionByName(
            hot_duplicate_spans
        )
        removed_spans = scratch.result(_merge_spans(spans))
    return expand_struct(
        join_results(docs, removed_spans),
        let(text_or_empty().cast("binary"), _remove_spans),
    )


def _pieces(docs: DataFrame, window_size: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window is contained in exactly one chunk."""
    texts = (
        select_texts(docs)
        .selectExpr("doc", "binary(text) AS text")
        .filter(f"length(text) >= {window_size}")
    )
    chunk_starts = texts.selectExpr(
        "*",
        f"explode(sequence(0L, length(text) - {window_size}, {PIECE_BYTES})) AS start",
    )
    return chunk_starts.selectExpr(
        "doc",
        "start",
        f"substring(text, int(start + 1), {PIECE_BYTES + window_size - 1}) AS text",
    )


@dataclass(frozen=True)
class _AnchorPartitioner:
    """Assigns partition keys to windows by their `anchor`-byte anchors, with one key per `stretch` windows."""

    window: int
    anchor: int
    stretch: int
    crowd: float

    @property
    def _spacing(self) -> int:
        """Approximate number of consecutive windows that share an anchor."""
        return (self.window - self.anchor) // 2 + 1

    @property
    def block_bytes(self) -> int:
        return min(BLOCK_BYTES, self._spacing * BLOCK_BYTES // 4)

    def encode(self, batch: pa.RecordBatch) -> tuple[int, Arrays]:
        data, lengths = _joined(batch["text"])
        doc_keys = (
            batch["doc"].field("variant").to_numpy()
            ^ batch["doc"].field("id").fill_null(0).to_numpy()
        )
        return len(data) // self._spacing, (
            data,
            lengths,
            batch["start"].to_numpy(),
            mix64(doc_keys.view(np.uint64)),
        )

    def _anchors(self, data: np.ndarray, lengths: np.ndarray) -> Arrays:
        """Return the chunk index, first and last window, and anchor hash of each run of windows sharing an anchor."""
        run_starts, anchor_positions, hashes = [], [], []
        for batch_start in range(0, len(data) - self.window + 1, WINDOW_BATCH_SIZE):
            substring_hashes = _hash_substrings(
                data[batch_start : batch_start + WINDOW_BATCH_SIZE + self.window - 1],
                self.anchor,
            )
            minimizers = _find_minimizers(
                substring_hashes, self.window - self.anchor + 1
            )
            first = np.flatnonzero(change_mask(minimizers))
            run_starts.append(batch_start + first)
            anchor_positions.append(batch_start + minimizers[first])
            # Minimizer hashes are biased towards small values; rehash them to spread them across shards.
            hashes.append(mix64(substring_hashes[minimizers[first]]))
        is_new_anchor = change_mask(np.concatenate(anchor_positions))
        run_starts = np.concatenate(run_starts)[is_new_anchor]
        hashes = np.concatenate(hashes)[is_new_anchor]

        # The block was treated as one text above. Split runs at chunk boundaries and drop windows that cross them.
        offsets = segment_offsets(lengths)
        first = np.sort(np.concatenate([run_starts, offsets]), kind="stable")
        first = first[change_mask(first)]
        chunk_idx = np.searchsorted(offsets, first, "right") - 1
        last = np.minimum(
            np.append(first[1:], len(data)) - 1,
            (offsets + lengths - self.window)[chunk_idx],
        )
        is_valid = first <= last
        return (
            chunk_idx[is_valid],
            first[is_valid],
            last[is_valid],
            hashes[np.searchsorted(run_starts, first[is_valid], "right") - 1],
        )

    def records(
        self,
        data: np.ndarray,
        lengths: np.ndarray,
        starts: np.ndarray,
        doc_hashes: np.ndarray,
    ) -> Arrays:
        """Return each distinct anchor in a block with its occurrence count and a candidate partition key."""
        chunk_idx, first, _, hashes = self._anchors(data, lengths)
        segment_idx = (
            first + (starts - segment_offsets(lengths))[chunk_idx]
        ) // self.stretch
        candidate_keys = (
            (
                mix64(doc_hashes[chunk_idx] + segment_idx.astype(np.uint64))
                >> np.uint64(33)
            ).astype(np.int64)
            + CROWDED
            + 1
        )
        distinct_idx, inverse = distinct_rows(hashes)
        return (
            hashes[distinct_idx],
            hashes[distinct_idx],
            np.bincount(inverse),
            _min_by_group(inverse, candidate_keys),
        )

    def choose_homes(
        self, hashes: np.ndarray, counts: np.ndarray, candidate_keys: np.ndarray
    ) -> Arrays:
        inverse = distinct_rows(hashes)[1]
        totals = np.bincount(inverse, counts)
        return [
            np.select(
                [totals == 1, totals > self.crowd],
                [UNIQUE, CROWDED],
                _min_by_group(inverse, candidate_keys),
            )[inverse]
        ]

    def cut_by_home(
        self, exchange: Exchange, block: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Return one chunk per run of windows with the same partition key, splitting long runs."""
        data, lengths, starts, _ = unpack(block["data"][0])
        chunk_idx, first, last, hashes = self._anchors(data, lengths)
        distinct_idx, inverse = distinct_rows(hashes)
        partition_keys = exchange.in_order(hashes[distinct_idx], responses)[0][inverse]
        run_start = np.maximum.accumulate(
            np.where(change_mask(chunk_idx, partition_keys), first, 0)
        )
        start_idx = np.flatnonzero(
            change_mask(run_start, (first - run_start) // self.stretch)
        )
        end_idx = np.append(start_idx[1:], len(partition_keys)) - 1
        start_idx, end_idx = (
            start_idx[partition_keys[start_idx] != UNIQUE],
            end_idx[partition_keys[start_idx] != UNIQUE],
        )
        chunk_starts = first[start_idx]
        chunk_ends = last[end_idx] + self.window
        doc_offsets = (starts - segment_offsets(lengths))[chunk_idx[start_idx]]
        texts = pa.array(
            [data[start:end].tobytes() for start, end in zip(chunk_starts, chunk_ends)],
            pa.binary(),
        )
        docs = block["docs"][0].values.take(chunk_idx[start_idx])
        return pa.table(
            {
                "doc": docs,
                "start": chunk_starts + doc_offsets,
                "end": chunk_ends + doc_offsets,
                "text": texts,
                "home": partition_keys[start_idx],
            }
        )


def _deduplicate_chunks(
    scratch: ScratchSpace, chunks: DataFrame, partitioner: _AnchorPartitioner
) -> tuple[DataFrame, DataFrame]:
    """Extract candidate chunks; return the first occurrence of each with its `home`, and the duplicates' spans."""
    blocks = make_blocks(
        scratch,
        chunks.select("doc", "start", "text"),
        partitioner.encode,
        partitioner.block_bytes,
    )
    exchange = create_exchange(blocks, total_size(blocks))
    partition_keys = exchange.send(blocks, partitioner.records).answered(
        partitioner.choose_homes
    )
    candidates = scratch.table(
        apply_responses(
            blocks,
            partition_keys,
            partial(partitioner.cut_by_home, exchange),
            CHUNK_SCHEMA,
        )
    )
    scratch.release(blocks)
    first_occurrences = candidates.groupBy("home", "text").agg(
        F.min(struct("doc", "start", "end")).alias("place")
    )
    distinct_chunks = scratch.table(first_occurrences.select("place.*", "text", "home"))
    return distinct_chunks, candidates.select("doc", "start", "end").join(
        distinct_chunks.hint("merge"), ["doc", "start"], "left_anti"
    )


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), lengths


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    if length < 8:
        return ngram_hashes(data.astype(np.uint64), length)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return ngram_hashes(mix64(uint64_view), length, covered=8)


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum, by upper 32 bits, in each sliding window of `width` hashes."""
    keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.view(np.int64) & 0xFFFFFFFF


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(group_ids.max() + 1, values.max())
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _find_duplicates_by_shard(chunks: DataFrame, window_size: int) -> DataFrame:
    total_bytes = chunks.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(chunks.sparkSession)
    num_shards = max(num_partitions, total_bytes // SHARD_BYTES)
    # Repartition explicitly: the cost per byte is far higher than Spark assumes when sizing tasks by input size.
    sharded = chunks.withColumn("shard", col("home") % num_shards).repartition(
        min(num_shards, 8 * num_partitions), "shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _find_duplicate_spans(shard, window_size), SPAN_SCHEMA
    )


def _find_duplicate_spans(chunks: pa.Table, window_size: int) -> pa.Table:
    """Return the spans of a shard's windows that duplicate an earlier one. Chunks are concatenated in corpus order."""
    sort_keys = [
        ("doc.id", "ascending"),
        ("doc.variant", "ascending"),
        ("start", "ascending"),
    ]
    chunks = chunks.take(
        pc.sort_indices(chunks.flatten(), sort_keys, null_placement="at_start")
    )
    data, lengths = _joined(chunks["text"].combine_chunks())
    text = np.append(data + np.uint16(1), np.uint16(0))
    order = build_suffix_array(text)
    group_ids = np.cumsum(
        (build_plcp_array(text, order) < window_size)[order], dtype=np.int32
    )

    run_lengths = np.column_stack(
        [lengths - window_size + 1, np.full(len(lengths), window_size - 1)]
    ).ravel()
    is_window = np.append(
        np.repeat(np.tile([True, False], len(lengths)), run_lengths), False
    )[order]
    window_starts = order[is_window]
    group_ids = group_ids[is_window]
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[
        window_starts[
            window_starts > _min_by_group(group_ids, window_starts)[group_ids]
        ]
    ] = True

    duplicate_starts = np.flatnonzero(is_duplicate)
    offsets = segment_offsets(lengths)
    chunk_idx = np.searchsorted(offsets, duplicate_starts, "right") - 1
    start_idx = np.flatnonzero(
        change_mask(chunk_idx, duplicate_starts - np.arange(len(duplicate_starts)))
    )
    starts = (
        duplicate_starts[start_idx]
        + (chunks["start"].to_numpy() - offsets)[chunk_idx[start_idx]]
    )
    ends = starts + np.diff(start_idx, append=len(duplicate_starts)) + window_size - 1
    return pa.table(
        {"doc": chunks["doc"].take(chunk_idx[start_idx]), "start": starts, "end": ends}
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans into maximal `removed` ranges.

    No two spans share a window, so sorting by start also sorts by end.
    """
    sorted_spans = spans.groupBy("doc").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    return sorted_spans.selectExpr(
        "doc",
        """zip_with(filter(spans, (span, at) -> coalesce(get(spans, at - 1).end < span.start, true)),
                    filter(spans, (span, at) -> coalesce(get(spans, at + 1).start > span.end, true)),
                    (first, last) -> named_struct('start', int(first.start), 'end', int(last.end))) AS removed""",
    )


def _remove_spans(data: Column) -> Column:
    removed = coalesce("removed", array())
    starts = array_prepend(removed["end"], 0)
    ends = array_append(removed["start"], F.length(data))
    # `concat_ws` requires strings; the round-trip cast preserves the bytes.
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    n_removed = aggregate(
        removed, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return struct(
        concat_ws("", parts).cast("binary").alias("kept"),
        removed.alias("removed"),
        F.length(data).cast("bigint").alias("n_bytes"),
        n_removed.cast("bigint").alias("n_removed"),
    )
