"""An n-gram language model with Katz backoff, with distributed training and scoring.

See Katz, "Estimation of Probabilities from Sparse Data" (1987). Counts up to five use Good-Turing discounting, and
each context's backoff weight redistributes exactly the discounted mass to words unseen in that context.
N-grams are not pruned.

A model is stored as a directory of Parquet tables, each hash-partitioned by its key:

- `vocabulary`: `word` (a 64-bit hash), its `id` and its `count`;
- `grams_<n>`: the ids `w<n-1>` ... `w0`, numbered by their distance from the predicted word, and the `count`;
- `contexts_<n>`: `w<n-1>` ... `w1`, the `total` used to normalise n-gram counts, and the `backoff` weight.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillstar.files import Folder
from tillstar.llm.arrays import distinct_rows, mix64, ranges, segment_offsets
from tillstar.llm.blocks import (
    BLOCK_SCHEMA,
    CELL_SCHEMA,
    Arrays,
    RoutedCells,
    Exchange,
    create_exchange,
    pack,
    received,
    build_responses,
    token_blocks,
    total_size,
    unpack,
    apply_responses,
)
from tillstar.llm.documents import DOC_TYPE, join_results
from tillstar.operators.joins import skew_join
from tillstar.scratch import (
    LARGE_ROW_WRITE_OPTIONS,
    ScratchSpace,
    materialize_to_parquet,
)

MAX_DISCOUNTED = 5
# Subtracted from a count when the counts of counts give no usable Good-Turing estimate, e.g. in a tiny corpus.
FALLBACK_DISCOUNT = 0.5
BASE_SMOOTHING = 0.1
END_HASH = np.uint64(0)
START_ID, UNKNOWN_ID, FIRST_WORD_ID = 0, 1, 2
SUMMARY_FILE = "summary.json"
# Delta-encode sorted ids and small counts, which is cheaper than dictionary encoding once the dictionary overflows.
NUMERIC_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}
SCORE_SCHEMA = (
    f"doc {DOC_TYPE}, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class ModelSummary:
    """Model statistics stored outside the tables. `discounted[n - 1][c]` is the discounted value of n-gram count c."""

    tokens: int
    words: int
    unigram_total: int
    unseen_words: int
    freed_count: float
    discounted: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounted)


class KatzModel:
    """A Katz backoff model stored in a directory.

    Text is tokenised into ASCII-lowercased words followed by one end token, and contexts are padded with a start
    token. The discounted unigram mass is split evenly across out-of-vocabulary words, whose number comes from
    Chao's estimator, so gibberish gets a low probability. Null or empty text yields only the end token.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.summary = ModelSummary(
            **json.loads(Folder(spark, path).read_text(SUMMARY_FILE))
        )

    @classmethod
    def train(cls, docs: DataFrame, path: str, order: int = 2) -> Self:
        """Train on the full text of every row, including duplicates, and write the model to a new directory.

        A model trained on empty input assigns probability 1 to every text.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            _write_model(scratch, path, order, token_blocks(scratch, docs))
        return cls(docs.sparkSession, path)

    @classmethod
    def train_and_score(
        cls, docs: DataFrame, is_train: Column, path: str, order: int = 2
    ) -> DataFrame:
        """Train on the rows where `is_train` is true and score all rows, tokenising each text only once."""
        is_train = is_train.eqNullSafe(True)
        with ScratchSpace(docs.sparkSession) as scratch:
            splits = (
                token_blocks(scratch, docs.filter(condition))
                for condition in (is_train, ~is_train)
            )
            blocks = _write_model(scratch, path, order, *splits)
            return join_results(
                docs, cls(docs.sparkSession, path)._scored(scratch, blocks)
            )

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/{name}")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the log10 probability of the full text), `n_tokens`, `n_known` and `base_score`.

        `base_score` is the log10 probability under a unigram baseline with additive smoothing of 0.1.
        See `documents` for how duplicate rows and unusual columns are handled.
        """
        with ScratchSpace(self._spark) as scratch:
            raw_blocks = token_blocks(scratch, docs)
            blocks = _encode_blocks(
                scratch,
                self._exchange(raw_blocks),
                raw_blocks,
                self.table("vocabulary"),
            )
            scratch.release(raw_blocks)
            return join_results(docs, self._scored(scratch, blocks))

    def _exchange(self, blocks: DataFrame) -> Exchange:
        return create_exchange(blocks, max(total_size(blocks), self.summary.tokens))

    def _scored(self, scratch: ScratchSpace, blocks: DataFrame) -> DataFrame:
        """Look up the n-grams and contexts of encoded blocks in the model tables and sum token scores per document."""
        exchange = self._exchange(blocks)
        responses = self._spark.sql(
            "SELECT 0L AS block, 0L AS shard, X'' AS data, '' AS source LIMIT 0"
        )
        for n in range(2, self.summary.order + 1):
            for source, distances, value_cols in _lookup_specs(n):
                table = self.table(source).select(
                    *_word_columns(distances), *value_cols
                )
                requests = exchange.send(blocks, partial(_ngram_requests, distances))
                results = scratch.table(
                    _lookup_keys(exchange, requests, table, len(distances)),
                    LARGE_ROW_WRITE_OPTIONS,
                )
                responses = responses.unionByName(
                    results.withColumn("source", lit(source))
                )
        scores = apply_responses(
            blocks,
            responses,
            partial(_score_block, self.summary, exchange),
            SCORE_SCHEMA,
        )
        return scratch.result(scores.dropDuplicates(["doc"]))


def good_turing(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Return discounted values for counts 0 to 5, such that the total discount equals the singleton mass."""
    frequencies = [
        counts_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED + 2)
    ]
    correction = (
        (MAX_DISCOUNTED + 1) * frequencies[-1] / frequencies[1] if frequencies[1] else 1
    )
    discounted = [0.0]
    for count in range(1, MAX_DISCOUNTED + 1):
        estimate = 0.0
        if frequencies[count] and correction < 1:
            estimate = (
                (count + 1) * frequencies[count + 1] / frequencies[count]
                - count * correction
            ) / (1 - correction)
        discounted.append(
            estimate if 0 < estimate < count else count - FALLBACK_DISCOUNT
        )
    return [*discounted, MAX_DISCOUNTED + 1.0]


def _write_model(
    scratch: ScratchSpace,
    path: str,
    order: int,
    train_blocks: DataFrame,
    eval_blocks: DataFrame | None = None,
) -> DataFrame:
    """Train on `train_blocks` and write the model. Release both inputs and return their encoded union."""
    if order < 1:
        raise ValueError("order must be positive.")
    n_tokens = total_size(train_blocks)
    exchange = create_exchange(train_blocks, n_tokens)
    vocabulary = materialize_to_parquet(
        _count_words(exchange, train_blocks),
        f"{path}/vocabulary",
        NUMERIC_PARQUET_OPTIONS,
    )
    count_freqs = _counts_of_counts(vocabulary)
    discounted = [good_turing(count_freqs)]
    freed_count = sum(
        n_words * (count - discounted[0][count])
        for count, n_words in count_freqs.items()
    )
    unigram_total = n_tokens + (freed_count == 0)

    # Negative ids mark blocks that are scored but excluded from training.
    all_blocks = (
        train_blocks
        if eval_blocks is None
        else train_blocks.unionByName(
            eval_blocks.withColumn("block", -1 - col("block"))
        )
    )
    blocks = _encode_blocks(scratch, exchange, all_blocks, vocabulary)
    scratch.release(*filter(None, (train_blocks, eval_blocks)))
    lower_order = None
    for n in range(2, order + 1):
        ngrams = materialize_to_parquet(
            _count_ngrams(exchange, blocks.filter("block >= 0"), n),
            f"{path}/grams_{n}",
            NUMERIC_PARQUET_OPTIONS,
        )
        discounted.append(good_turing(_counts_of_counts(ngrams)))
        lower_order = ngrams, materialize_to_parquet(
            _compute_backoff_weights(ngrams, lower_order, discounted, unigram_total),
            f"{path}/contexts_{n}",
        )

    unseen_words = max(
        1,
        count_freqs.get(1, 0)
        * (count_freqs.get(1, 0) - 1)
        // (2 * count_freqs.get(2, 0) + 2),
    )
    summary = ModelSummary(
        n_tokens,
        vocabulary.count(),
        unigram_total,
        unseen_words,
        freed_count or 1.0,
        discounted,
    )
    Folder(train_blocks.sparkSession, path).write_text(
        SUMMARY_FILE, json.dumps(asdict(summary))
    )
    return blocks


def _counts_of_counts(table: DataFrame) -> dict[int, int]:
    count_freqs = (
        table.filter(col("count") <= MAX_DISCOUNTED + 1)
        .groupBy("count")
        .agg(F.count("*"))
    )
    return dict(sorted(count_freqs.collect()))


def _word_columns(distances: Sequence[int]) -> list[str]:
    return [f"w{distance}" for distance in distances]


def _lookup_specs(n: int) -> list[tuple[str, range, list[str]]]:
    """Return (table name, key token distances, value columns) for the n-gram and context tables of order `n`."""
    return [
        (f"grams_{n}", range(n - 1, -1, -1), ["count"]),
        (f"contexts_{n}", range(n - 1, 0, -1), ["total", "backoff"]),
    ]


def _count_words(exchange: Exchange, blocks: DataFrame) -> DataFrame:
    """Build the vocabulary. Each shard assigns ids by descending frequency, so common words get small ids."""

    def partial_counts(
        lengths: np.ndarray, indexes: np.ndarray, hashes: np.ndarray
    ) -> Arrays:
        return *_word_requests(lengths, indexes, hashes), np.append(
            np.bincount(indexes), len(lengths)
        )

    def build_vocabulary_shard(cells: pa.Table) -> pa.Table:
        words, counts = received(cells)
        unique_idx, inverse = distinct_rows(words)
        totals = np.bincount(inverse, counts).astype(np.int64)
        order = np.argsort(-totals, kind="stable")
        ids = (
            FIRST_WORD_ID
            + cells["shard"][0].as_py()
            + exchange.shards * np.arange(len(order))
        )
        return pa.table(
            {"word": words[unique_idx][order], "id": ids, "count": totals[order]}
        )

    shards = exchange.send(blocks, partial_counts).shards
    return shards.applyInArrow(
        build_vocabulary_shard, "word bigint, id bigint, count bigint"
    )


def _count_ngrams(exchange: Exchange, blocks: DataFrame, n: int) -> DataFrame:
    """Return each n-gram with its `count`. Bigrams also get `shorter_count`, the unigram count of their last word."""
    distances = range(n - 1, -1, -1)
    names = [*_word_columns(distances), "count", *["shorter_count"] * (n == 2)]

    def partial_counts(
        lengths: np.ndarray, indexes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> Arrays:
        words, inverse = _distinct_ngrams(lengths, indexes, distances)
        keys = [ids[word] for word in words]
        return (
            _routing_hash(keys),
            *keys,
            np.bincount(inverse),
            *[counts[words[-1]]] * (n == 2),
        )

    def merge_counts(cells: pa.Table) -> pa.Table:
        columns = dict(zip(names, received(cells)))
        unique_idx, inverse = distinct_rows(*(columns[name] for name in names[:n]))
        totals = np.bincount(inverse, columns["count"]).astype(np.int64)
        return pa.table(
            {
                name: totals if name == "count" else column[unique_idx]
                for name, column in columns.items()
            }
        )

    schema = ", ".join(f"{name} bigint" for name in names)
    return exchange.send(blocks, partial_counts).shards.applyInArrow(
        merge_counts, schema
    )


def _compute_backoff_weights(
    ngrams: DataFrame,
    lower_order: tuple[DataFrame, DataFrame] | None,
    discounted: list[list[float]],
    unigram_total: int,
) -> DataFrame:
    """Compute each context's `total` and `backoff` weight.

    The weight is the context's leftover probability mass divided by the lower-order mass of its unseen words.
    If all of a context's counts are too high to be discounted, its total is incremented to reserve some mass.
    """

    def discounted_count(count_col: str, values: list[float]) -> Column:
        return when(
            col(count_col) < len(values), lit(values)[col(count_col).cast("int")]
        ).otherwise(col(count_col))

    context_cols = _word_columns(range(len(discounted) - 1, 0, -1))
    if lower_order:
        suffix_cols = [*context_cols[1:], "w0"]
        ngrams = skew_join(
            ngrams,
            lower_order[0].select(*suffix_cols, col("count").alias("shorter_count")),
            suffix_cols,
        )
    sums = ngrams.groupBy(*context_cols).agg(
        (F.sum("count") + (F.min("count") > MAX_DISCOUNTED).cast("int")).alias("total"),
        F.sum(discounted_count("count", discounted[-1])).alias("seen"),
        F.sum(discounted_count("shorter_count", discounted[-2])).alias("shorter_seen"),
    )
    if lower_order:
        totals = lower_order[1].select(
            *context_cols[1:], col("total").alias("shorter_total")
        )
        sums = skew_join(sums, totals, context_cols[1:])
    else:
        sums = sums.withColumn("shorter_total", lit(unigram_total))
    return sums.selectExpr(
        *context_cols,
        "total",
        "(1 - seen / total) / (1 - shorter_seen / shorter_total) AS backoff",
    )


def _encode_blocks(
    scratch: ScratchSpace, exchange: Exchange, blocks: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Encode each block as document lengths, token indexes, and the vocabulary id and count for each index."""

    def encode(block: pa.Table, responses: pa.Table) -> pa.Table:
        lengths, indexes, hashes = unpack(block["data"][0])
        ids, counts = exchange.in_order(
            _word_requests(lengths, indexes, hashes)[0], responses
        )
        ids = np.append(np.maximum(ids, UNKNOWN_ID), START_ID)
        counts = np.append(counts, 0)
        unique_idx, inverse = distinct_rows(ids)
        tokens = inverse[np.insert(indexes, np.cumsum(lengths), len(hashes))].astype(
            np.int32
        )
        data = pa.array(
            [pack(lengths + 1, tokens, ids[unique_idx], counts[unique_idx])]
        )
        return block.set_column(block.column_names.index("data"), "data", data)

    results = _lookup_keys(
        exchange,
        exchange.send(blocks, _word_requests),
        vocabulary.select("word", "id", "count"),
        1,
    )
    return scratch.table(
        apply_responses(blocks, results, encode, f"{BLOCK_SCHEMA}, block bigint"),
        LARGE_ROW_WRITE_OPTIONS,
    )


def _lookup_keys(
    exchange: Exchange, requests: RoutedCells, table: DataFrame, n_key_cols: int
) -> DataFrame:
    """Look up each requested key in `table` and return its value columns, or zeros if the key is missing."""

    def lookup_shard(shard_requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
        table_cols = (
            received(shard_rows)
            if len(shard_rows)
            else [np.zeros(0, dtype) for dtype in dtypes]
        )

        def get_values(*keys: np.ndarray) -> Arrays:
            unique_idx, inverse = distinct_rows(
                *map(np.concatenate, zip(table_cols, keys))
            )
            row_idx = np.full(len(unique_idx), -1)
            row_idx[inverse[: len(table_cols[0])]] = np.arange(len(table_cols[0]))
            return [
                np.append(column, 0)[row_idx[inverse[len(table_cols[0]) :]]]
                for column in table_cols[n_key_cols:]
            ]

        return (
            build_responses(shard_requests, get_values)
            if len(shard_requests)
            else shard_requests
        )

    dtypes = [
        np.float64 if dtype == "double" else np.int64 for _, dtype in table.dtypes
    ]
    routed_rows = exchange.send_table(
        table, lambda *columns: (_routing_hash(columns[:n_key_cols]), *columns)
    )
    return requests.returned(
        requests.shards.cogroup(routed_rows.shards).applyInArrow(
            lookup_shard, CELL_SCHEMA
        )
    )


def _routing_hash(keys: Arrays) -> np.ndarray:
    return mix64(
        reduce(lambda acc, key: mix64(acc + key.view(np.uint64)), keys, np.uint64(0))
    )


def _word_requests(
    _lengths: np.ndarray, _indexes: np.ndarray, hashes: np.ndarray
) -> Arrays:
    words = np.append(hashes, END_HASH).view(np.int64)
    return _routing_hash([words]), words


def _ngram_requests(
    distances: range, lengths: np.ndarray, indexes: np.ndarray, ids: np.ndarray, _counts
) -> Arrays:
    keys = [ids[word] for word in _distinct_ngrams(lengths, indexes, distances)[0]]
    return _routing_hash(keys), *keys


def _distinct_ngrams(
    lengths: np.ndarray, indexes: np.ndarray, distances: range
) -> tuple[Arrays, np.ndarray]:
    """Return the distinct n-grams and an inverse index that maps each token to its n-gram.

    N-grams are formed by lagging the tokens by each of `distances`. Index 0 is the start token.
    """
    columns = [np.roll(indexes, distance) for distance in distances]
    for column, distance in zip(columns, distances):
        column[ranges(segment_offsets(lengths), np.minimum(lengths, distance))] = 0
    unique_idx, inverse = distinct_rows(*columns)
    return [column[unique_idx] for column in columns], inverse


def _score_block(
    summary: ModelSummary, exchange: Exchange, block: pa.Table, responses: pa.Table
) -> pa.Table:
    lengths, indexes, ids, counts = unpack(block["data"][0])

    def lookup_per_token(source: str, distances: range) -> Arrays:
        words, inverse = _distinct_ngrams(lengths, indexes, distances)
        cells = responses.filter(pc.equal(responses["source"], source))
        return [
            column[inverse]
            for column in exchange.in_order(
                _routing_hash([ids[word] for word in words]), cells
            )
        ]

    def discounted_count(n: int, count: np.ndarray) -> np.ndarray:
        return np.where(
            count > MAX_DISCOUNTED,
            count,
            np.take(summary.discounted[n - 1], count, mode="clip"),
        )

    def probability(n: int) -> np.ndarray:
        if n == 1:
            oov_count = summary.freed_count / summary.unseen_words
            return (
                np.where(counts > 0, discounted_count(1, counts), oov_count)
                / summary.unigram_total
            )[indexes]
        lower_order_prob = probability(n - 1)
        (count,), (total, backoff) = (
            lookup_per_token(source, distances)
            for source, distances, _ in _lookup_specs(n)
        )
        return np.where(
            count > 0,
            discounted_count(n, count) / np.maximum(total, 1),
            np.where(total > 0, backoff, 1) * lower_order_prob,
        )

    base_log_probs = np.log10(
        (counts + BASE_SMOOTHING)
        / (summary.tokens + BASE_SMOOTHING * (summary.words + 1))
    )
    token_metrics = {
        "n_known": (counts > 0).astype(np.int64)[indexes],
        "base_score": base_log_probs[indexes],
        "score": np.log10(probability(summary.order)),
    }
    sums = {
        name: np.add.reduceat(values, segment_offsets(lengths))
        for name, values in token_metrics.items()
    }
    return pa.table({"doc": block["docs"][0].values, "n_tokens": lengths, **sums})
