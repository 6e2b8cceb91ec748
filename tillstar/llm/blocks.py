"""Corpus-wide counts and lookups for operators that produce one record per token.

A Spark row per token costs several times the token itself, so each row instead holds a *block*: a few megabytes of
documents as packed arrays. A block pre-aggregates its records by key and hash-partitions them into *cells*, one row
per shard. Spark groups the cells by shard for aggregation or lookup, then groups the responses by block.

Even a hot key emits at most one record per block, and the shard count grows with the corpus, so no task ever holds
more than one block or shard. With very many shards, cells would shrink to single records, so the shuffle then runs
in several stages, through *relays* that each receive about as much data as a shard.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from tillstar.llm.arrays import change_mask, split_words, string_hashes
from tillstar.llm.documents import DOC_TYPE, select_texts
from tillstar.runtime import get_shuffle_partitions
from tillstar.scratch import LARGE_ROW_WRITE_OPTIONS, ScratchSpace

Arrays = Sequence[np.ndarray]

BLOCK_SCHEMA = f"size bigint, docs array<{DOC_TYPE}>, data binary"
CELL_SCHEMA = "block bigint, shard bigint, data binary"
TOKEN_BLOCK_BYTES = 6 << 20
RECORDS_PER_SHARD = 1 << 20
MAX_CELLS_PER_SENDER = 512
# Per-row overhead added to the text size, so that a block of empty texts is bounded too.
ROW_BYTES = 64


def pack(*arrays: np.ndarray) -> bytes:
    """Byte-shuffle and compress numeric arrays, dropping high bytes that are zero in every value."""
    packed = []
    for array in map(np.ascontiguousarray, arrays):
        width = (
            int(array.view(f"u{array.itemsize}").max(initial=0)).bit_length() + 7
        ) // 8
        planes = array.view(np.uint8).reshape(-1, array.itemsize).T[:width]
        packed.append(
            (
                array.dtype.str,
                len(array),
                width,
                pa.compress(planes.ravel(), "zstd", asbytes=True),
            )
        )
    return pickle.dumps(packed)


def unpack(data: pa.Scalar) -> list[np.ndarray]:
    arrays = []
    for dtype, length, width, compressed in pickle.loads(data.as_buffer()):
        array = np.zeros(length, dtype)
        planes = np.frombuffer(
            pa.decompress(compressed, length * width, "zstd"), np.uint8
        ).reshape(width, length)
        for offset, plane in enumerate(planes):
            array.view(np.uint8)[offset :: array.itemsize] = plane
        arrays.append(array)
    return arrays


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `target_bytes` of `text` each. Longer texts are never split."""
    buffer, byte_offset = [], 0
    for batch in filter(len, batches):
        ends = byte_offset + np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, dtype=np.int64
        )
        start = 0
        for last in np.flatnonzero(np.diff(ends // target_bytes, prepend=0)):
            yield pa.concat_batches([*buffer, batch[start : last + 1]])
            buffer, start = [], last + 1
        buffer += [batch[start:]] if start < len(batch) else []
        byte_offset = ends[-1] % target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def make_blocks(
    scratch: ScratchSpace,
    df: DataFrame,
    encode: Callable[[pa.RecordBatch], tuple[int, Arrays]],
    block_bytes: int,
) -> DataFrame:
    """Store rows of `doc` and `text` as blocks. `encode` returns a block's record count and its arrays."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, block_bytes):
            size, arrays = encode(batch)
            docs = pa.ListArray.from_arrays([0, len(batch)], batch["doc"])
            yield pa.record_batch(
                {"size": [size], "docs": docs, "data": [pack(*arrays)]}
            )

    # Persist the block ids to a scratch table so that recomputation cannot change them.
    blocks = df.mapInArrow(encode_blocks, BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    return scratch.table(blocks, LARGE_ROW_WRITE_OPTIONS)


def token_blocks(scratch: ScratchSpace, docs: DataFrame) -> DataFrame:
    """Tokenise ASCII-lowercased text into blocks of per-document token counts, token ids and vocabulary hashes."""

    def encode(batch: pa.RecordBatch) -> tuple[int, Arrays]:
        lengths, token_ids, vocab = split_words(pc.ascii_lower(batch["text"]))
        return len(token_ids) + len(lengths), (lengths, token_ids, string_hashes(vocab))

    return make_blocks(scratch, select_texts(docs), encode, TOKEN_BLOCK_BYTES)


def total_size(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("size")).first()[0] or 0


class RoutedCells:
    """Cells grouped by destination in `shards`, with the relay stages needed to route responses back.

    Each input cell covers `span` shards; every relay stage divides that by `fan_out`.
    """

    def __init__(self, cells: DataFrame, span: int, fan_out: int):
        self._steps: list[tuple[GroupedData, int]] = []
        while span > 1:
            relays = cells.selectExpr(
                "*", f"shard * {span} + pmod(xxhash64(block), {span}) AS relay"
            ).groupBy("relay")
            span //= fan_out
            self._steps.append((relays, span))
            cells = relays.applyInArrow(_make_request_relay(span), CELL_SCHEMA)
        self.shards = cells.groupBy("shard")

    def answered(self, handler: Callable[..., Arrays]) -> DataFrame:
        """Return the response cells for all blocks. `handler` maps a shard's record columns to per-record values."""
        return self.returned(
            self.shards.applyInArrow(
                lambda shard: build_responses(shard, handler), CELL_SCHEMA
            )
        )

    def returned(self, responses: DataFrame) -> DataFrame:
        """Route the shards' `build_responses` output back through the relays."""
        for relays, span in reversed(self._steps):
            responses = relays.cogroup(responses.groupBy("block")).applyInArrow(
                _make_response_relay(span), CELL_SCHEMA
            )
        return responses


@dataclass(frozen=True)
class Exchange:
    """Partitions records into shards by the high bits of a uniformly distributed 64-bit hash of their key.

    Records are passed as (key_hashes, column, ...). They compress best when the first column is sorted.
    """

    shards: int
    fan_out: int = MAX_CELLS_PER_SENDER

    def cells(
        self, block: int, key_hashes: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        return _partition_into_cells(
            block, self._shards_of(key_hashes), self._span, columns
        )

    def send(self, blocks: DataFrame, to_records: Callable[..., Arrays]) -> RoutedCells:
        """Shuffle the records of all blocks to their shards. `to_records` is called with each block's arrays."""

        def partition_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                    yield self.cells(block, *to_records(*unpack(data)))

        return RoutedCells(
            blocks.select("block", "data").mapInArrow(partition_blocks, CELL_SCHEMA),
            self._span,
            self.fan_out,
        )

    def send_table(
        self, table: DataFrame, to_records: Callable[..., Arrays]
    ) -> RoutedCells:
        """Shuffle a plain numeric table's rows to their shards. `to_records` is called with each chunk's columns."""

        def build_cells(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
            key_hashes, *columns = to_records(
                *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
            )
            return self.cells(int(key_hashes[0]) >> 1, key_hashes, *columns)

        def partition_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in filter(len, batches):
                buffer.append(batch)
                if sum(map(len, buffer)) >= RECORDS_PER_SHARD:
                    yield build_cells(buffer)
                    buffer = []
            if buffer:
                yield build_cells(buffer)

        return RoutedCells(
            table.mapInArrow(partition_rows, CELL_SCHEMA), self._span, self.fan_out
        )

    def in_order(self, key_hashes: np.ndarray, responses: pa.Table) -> list[np.ndarray]:
        """Return a block's responses in the order in which its records were sent."""
        return _restore_record_order(self._shards_of(key_hashes), self._span, responses)

    @property
    def _span(self) -> int:
        span = 1
        while span * self.fan_out < self.shards:
            span *= self.fan_out
        return span

    def _shards_of(self, key_hashes: np.ndarray) -> np.ndarray:
        shards = (key_hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        return shards.astype(np.min_scalar_type(self.shards))


def create_exchange(blocks: DataFrame, num_records: int) -> Exchange:
    """Create an exchange with enough shards for both `num_records` and the session's shuffle parallelism."""
    return Exchange(
        max(
            2 * get_shuffle_partitions(blocks.sparkSession),
            num_records // RECORDS_PER_SHARD,
        ),
        MAX_CELLS_PER_SENDER,
    )


def received(cells: pa.Table) -> list[np.ndarray]:
    """Unpack the cells and concatenate their records into one array per column."""
    return _concat_cells(_unpack_cells(cells))


def build_responses(cells: pa.Table, handler: Callable[..., Arrays]) -> pa.Table:
    """Build a response for each of a shard's cells. `handler` maps the columns of all records to per-record values."""
    unpacked = _unpack_cells(cells)
    ends = np.cumsum([len(cell[0]) for cell in unpacked])
    values = [
        np.split(column, ends[:-1]) for column in handler(*_concat_cells(unpacked))
    ]
    return pa.table(
        {
            "block": cells["block"],
            "shard": cells["shard"],
            "data": [pack(*cell) for cell in zip(*values)],
        }
    )


def apply_responses(
    blocks: DataFrame,
    responses: DataFrame,
    finalize: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `finalize` to each block (a single-row table) and its response cells."""
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    # Wrap in a lambda: Spark counts parameters to decide whether to pass the key, and would count a method's `self`.
    return cogrouped.applyInArrow(lambda block, cells: finalize(block, cells), schema)


def _partition_into_cells(
    sender: int, shards: np.ndarray, span: int, columns: Arrays
) -> pa.RecordBatch:
    """Build one cell per `span` shards. Records that need another hop get their shard id appended as a column."""
    targets, (first, *rest) = shards // span, (
        [*columns, shards] if span > 1 else columns
    )
    order = np.argsort(targets, kind="stable")
    starts = np.flatnonzero(change_mask(targets[order]))
    data = [
        pack(
            np.diff(first[indexes], prepend=first.dtype.type(0)),
            *(column[indexes] for column in rest),
        )
        for indexes in np.split(order, starts)[1:]
    ]
    senders = np.full(len(starts), sender)
    targets = targets[order[starts]].astype(np.int64)
    return pa.record_batch(
        {"block": senders, "shard": targets, "data": pa.array(data, pa.binary())}
    )


def _restore_record_order(
    shards: np.ndarray, span: int, responses: pa.Table
) -> list[np.ndarray]:
    order = np.argsort(shards // span, kind="stable")
    columns = _concat_cells(map(unpack, responses.sort_by("shard")["data"]))
    for column in columns:
        column[order] = column.copy()
    return columns


def _make_request_relay(span: int) -> Callable[[pa.Table], pa.Table]:
    def relay_requests(cells: pa.Table) -> pa.Table:
        *columns, shards = received(cells.sort_by("block"))
        return pa.table(
            _partition_into_cells(cells["relay"][0].as_py(), shards, span, columns)
        )

    return relay_requests


def _make_response_relay(span: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def relay_responses(cells: pa.Table, responses: pa.Table) -> pa.Table:
        return build_responses(
            cells.sort_by("block"),
            lambda *columns: _restore_record_order(columns[-1], span, responses),
        )

    return relay_responses


def _unpack_cells(cells: pa.Table) -> list[Arrays]:
    return [
        (np.cumsum(deltas, dtype=deltas.dtype), *rest)
        for deltas, *rest in map(unpack, cells["data"])
    ]


def _concat_cells(cells: Iterable[Arrays]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*cells)]
