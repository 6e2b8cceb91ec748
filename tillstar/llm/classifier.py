"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). In each epoch every shard of
examples runs online updates from the same initial state, and Spark averages the shards' deltas per feature. The
weights are a fixed-size vector, so they are safe to broadcast regardless of corpus size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit, pmod, xxhash64

from tillstar.llm.arrays import (
    change_mask,
    distinct_rows,
    ngram_hashes,
    mix64,
    split_words,
    segment_offsets,
    string_hashes,
)
from tillstar.llm.blocks import (
    Arrays,
    rebatch_by_bytes,
    create_exchange,
    pack,
    received,
)
from tillstar.llm.documents import sanitize_utf8
from tillstar.scratch import LARGE_ROW_WRITE_OPTIONS, ScratchSpace

FEATURE_BITS = 20
BATCH_BYTES = 1 << 20
EXAMPLES_PER_SHARD = 2_500
# A word shape keeps punctuation and collapses each run of uppercase letters, other letters or digits to one character.
SHAPE_RUNS = {r"[\p{Ll}\p{Lo}\p{M}]+": "x", r"\p{Lu}+": "X", r"\p{N}+": "0"}
REPEAT_SHAPE = np.uint64(1)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the learning rate's `alpha` and `beta`, and the L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights minimising the regularised loss so far from gradient sums z and sums of squares n."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update z and n, the rows of `state`, in place with one example."""
        z, n = state[0][features], state[1][features]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient * gradient
        state[0][features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][features] = new_n


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    epochs: int = 3,
    ftrl: FtrlParams = FtrlParams(),
) -> np.ndarray:
    """Train weights on the full text of at most `max_examples` labelled documents, sampled by a hash of the id.

    `labels` has `doc_id` and `label` (0 or 1). Null, conflicting and unmatched labels are ignored, and duplicate ids
    count as one example. Without examples all weights are 0. The result does not depend on partitioning.
    """
    deduped = labels.groupBy("doc_id").agg(
        expr("if(min(label) = max(label), int(max(label)), NULL) AS label")
    )
    valid = deduped.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    state = np.zeros((2, 1 << FEATURE_BITS))
    with ScratchSpace(docs.sparkSession) as scratch:
        sampled = scratch.table(
            valid.withColumn("draw", xxhash64("doc_id"))
            .orderBy("draw")
            .limit(max_examples)
        )
        num_shards = max(1, math.ceil(sampled.count() / EXAMPLES_PER_SHARD))
        labelled = docs.select("doc_id", sanitize_utf8().alias("text")).join(
            broadcast(sampled), "doc_id"
        )
        unique_docs = labelled.groupBy("draw", "label").agg(F.max("text").alias("text"))
        sharded = unique_docs.withColumn(
            "shard", pmod("draw", lit(num_shards))
        ).groupBy("shard")
        examples = scratch.table(
            sharded.applyInArrow(_pack_examples, "block bigint, data binary"),
            LARGE_ROW_WRITE_OPTIONS,
        )
        for _ in range(epochs):
            deltas = scratch.table(_train_epoch(examples, state, ftrl)).toArrow()
            state[:, deltas["feature"].to_numpy()] += (
                np.stack([deltas["z"], deltas["n"]]) / num_shards
            )
    return ftrl.weights(*state)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add `score`, the probability of label 1, computed solely from each row's full text.

    Null text is scored as an empty string. An existing `score` column is replaced.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        margins = [
            np.add.reduceat(
                broadcast_weights.value[features] * values, segment_offsets(sizes)
            )
            for sizes, features, values in _vectorize_batches(
                [pa.record_batch({"text": texts})]
            )
        ]
        return pa.array(_sigmoid(np.concatenate([np.zeros(0), *margins])))

    return docs.withColumn("score", predict_probability(sanitize_utf8()))


def sparse_vectors(texts: pa.Array) -> Arrays:
    """Return the feature count per text, followed by the concatenated feature indexes and values.

    There are three L2-normalised feature groups: word unigrams and bigrams; word-shape unigrams and bigrams, which
    generalise to unseen words; and a bias term with a log-scale length bucket, present even for empty text.
    """
    lengths, token_ids, vocab = split_words(texts)
    token_rows = np.repeat(np.arange(len(texts)), lengths)
    rows = np.arange(len(texts))
    has_prev = ~change_mask(token_rows)
    vocab_shapes = vocab
    for pattern, replacement in SHAPE_RUNS.items():
        vocab_shapes = pc.replace_substring_regex(vocab_shapes, pattern, replacement)
    tokens = string_hashes(pc.utf8_lower(vocab))[token_ids]
    shapes = np.where(
        has_prev & ~change_mask(tokens),
        REPEAT_SHAPE,
        ~string_hashes(vocab_shapes)[token_ids],
    )

    def ngrams(hashes: np.ndarray) -> Arrays:
        return np.append(token_rows, token_rows[has_prev]), np.append(
            hashes, ngram_hashes(hashes, 2)[has_prev[1:]]
        )

    bias_terms = np.append(np.zeros(len(texts)), 2 + np.frexp(lengths)[1]).astype(
        np.uint64
    )
    groups = [
        _unit_vectors(*group)
        for group in (ngrams(tokens), ngrams(shapes), (np.tile(rows, 2), bias_terms))
    ]
    keys, values = map(np.concatenate, zip(*groups))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(change_mask(keys[order]))
    keys = keys[order][starts]
    values = np.add.reduceat(values[order], starts)
    return (
        np.bincount(keys >> FEATURE_BITS),
        (keys % (1 << FEATURE_BITS)).astype(np.int32),
        values.astype(np.float32),
    )


def _unit_vectors(rows: np.ndarray, hashes: np.ndarray) -> Arrays:
    """Return sorted (text, feature) keys and their counts, L2-normalised per text."""
    keys = np.sort(
        rows << FEATURE_BITS
        | (mix64(hashes) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    )
    starts = np.flatnonzero(change_mask(keys))
    keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype(float)
    return (
        keys,
        counts
        / np.sqrt(np.bincount(keys >> FEATURE_BITS, counts * counts))[
            keys >> FEATURE_BITS
        ],
    )


def _vectorize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    return (
        sparse_vectors(batch["text"])
        for batch in rebatch_by_bytes(batches, BATCH_BYTES)
    )


def _pack_examples(shard: pa.Table) -> pa.Table:
    shuffled = shard.sort_by("draw")
    vectors = map(np.concatenate, zip(*_vectorize_batches(shuffled.to_batches())))
    return pa.table(
        {
            "block": shard["shard"][:1],
            "data": [pack(shuffled["label"].to_numpy(), *vectors)],
        }
    )


def _train_epoch(examples: DataFrame, state: np.ndarray, ftrl: FtrlParams) -> DataFrame:
    """Run one epoch and return the per-feature deltas of z and n, summed across shards."""
    initial_state = examples.sparkSession.sparkContext.broadcast(
        state.astype(np.float32)
    )
    exchange = create_exchange(examples, state.size)

    def compute_deltas(
        labels: np.ndarray, sizes: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> Arrays:
        local_state = initial_state.value.astype(float)
        ends = np.cumsum(sizes)[:-1]
        for example in zip(
            np.split(features.astype(np.intp), ends), np.split(values, ends), labels
        ):
            ftrl.learn(local_state, *example)
        updated = np.flatnonzero((local_state != initial_state.value).any(axis=0))
        key_hashes = updated.astype(np.uint64) << np.uint64(64 - FEATURE_BITS)
        return (
            key_hashes,
            updated,
            *(local_state - initial_state.value)[:, updated].astype(np.float32),
        )

    def sum_deltas(cells: pa.Table) -> pa.Table:
        features, z, n = received(cells.sort_by("block"))
        distinct, inverse = distinct_rows(features)
        return pa.table(
            {
                "feature": features[distinct],
                "z": np.bincount(inverse, z),
                "n": np.bincount(inverse, n),
            }
        )

    return exchange.send(examples, compute_deltas).shards.applyInArrow(
        sum_deltas, "feature bigint, z double, n double"
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
