"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

See Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (ICDE 2017). Shingles
are ordered globally, rarest first, and range-partitioned into fragments. Each set is split into one segment per
fragment without replicating any shingle. A pair's overlap is computed per fragment and summed.

Prefix filtering limits the candidates without false negatives: similar sets must share a shingle early in the
order. For clustering, the sets containing a prefix shingle are first compared with a single pivot. After that, only
sets in different components are paired, so a large near-duplicate cluster is never expanded into all its pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    struct,
)

from tillstar.llm.arrays import (
    change_mask,
    distinct_rows,
    ngram_hashes,
    mix64,
    ranges,
    sort_segments,
    segment_offsets,
)
from tillstar.llm.blocks import (
    Arrays,
    Exchange,
    create_exchange,
    token_blocks,
    total_size,
    unpack,
    apply_responses,
)
from tillstar.llm.documents import DOC_TYPE, join_results
from tillstar.operators.components import connected_components
from tillstar.operators.joins import skew_join
from tillstar.scratch import ScratchSpace

FRAGMENTS = 8
DIGEST = ["digest_high", "digest_low"]
# Parity of a set's shared shingle count in each of 256 bins. The Hamming distance between two of these bitmaps
# is a lower bound on the size of the sets' symmetric difference.
PARITIES = ["parity_0", "parity_1", "parity_2", "parity_3"]
PROFILE_SCHEMA = f"doc {DOC_TYPE}, shared array<bigint>, " + ", ".join(
    f"{name} bigint" for name in ["size", *DIGEST, *PARITIES]
)


def similarity_classes(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles`, `component_id` and `is_representative`.

    `component_id` is the lowest id in the connected component, and `is_representative` flags that document.

    Each document is represented by its distinct shingles of `words` words, ASCII-lowercased and compared by 64-bit
    hash. A shorter document is a single shingle. Two documents are connected if their Jaccard similarity is greater
    than or equal to `threshold`. Null texts and texts without words never match. See the `documents` module for how
    duplicate rows and extra or conflicting columns are handled.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        join = _SetJoin(scratch, docs, words, threshold)
        components = connected_components(
            join.sets.select("node"), join.links(join.pivot_pairs())
        )
        cross_edges = scratch.table(join.links(join.pairs_across(components)))
        if not cross_edges.isEmpty():
            known_edges = components.selectExpr("node AS a", "component AS b")
            components = connected_components(
                join.sets.select("node"),
                known_edges.union(cross_edges.select("a", "b")),
            )
        members = join.sets.drop("shared").join(components, "node")
        representatives = members.groupBy("component").agg(F.min("doc").alias("leader"))
        assignments = scratch.table(
            skew_join(
                members, representatives, ["component"], keys_like=components
            ).select(*DIGEST, "leader")
        )
        profiles = join.profiles.select("doc", "size", *DIGEST)
        results = skew_join(
            profiles.distinct(), assignments, DIGEST, "left", keys_like=profiles
        ).selectExpr(
            "doc",
            "size AS n_shingles",
            "coalesce(leader, doc).id AS component_id",
            "coalesce(leader, doc) = doc AS is_representative",
        )
        return join_results(docs, scratch.result(results))


def similar_pairs(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return all similar pairs of distinct shingle sets as `doc_a`, `doc_b` and `similarity`.

    Each set is identified by its lowest document id. Unlike `similarity_classes`, the output grows quadratically
    with the size of a near-duplicate cluster.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        join = _SetJoin(scratch, docs, words, threshold)
        edges = scratch.table(
            join.links(
                join.pairs_across(join.sets.selectExpr("node", "node AS component"))
            )
        )
        for side in "ab":
            edges = skew_join(
                edges,
                join.sets.selectExpr(f"node AS {side}", f"doc AS doc_{side}"),
                [side],
            )
        id_exprs = (
            "least(doc_a, doc_b).id AS doc_a",
            "greatest(doc_a, doc_b).id AS doc_b",
        )
        return scratch.result(
            edges.selectExpr(*id_exprs, "overlap / (sizes - overlap) AS similarity")
        )


class _SetJoin:
    """Intermediate tables for a similarity join: document `profiles` and distinct candidate `sets` keyed by `node`."""

    def __init__(
        self, scratch: ScratchSpace, docs: DataFrame, words: int, threshold: float
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1."
            )
        self._scratch = scratch
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        self.profiles = self._profiles(docs, words)
        by_digest = self.profiles.filter("size(shared) > 0").groupBy(
            *DIGEST, "size", *PARITIES
        )
        distinct_sets = by_digest.agg(
            F.min("doc").alias("doc"), first("shared").alias("shared")
        )
        self.sets = scratch.table(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        self._prefixes = scratch.table(self._prefix_entries())
        self._segments = scratch.table(self._cut_into_fragments())

    def pivot_pairs(self) -> DataFrame:
        """Pair the sets that share a prefix shingle with a pivot: the set with the most slack (`reach - size`)."""
        pivot = F.max(struct(expr("entry.reach - entry.size"), "entry"))["entry"].alias(
            "other"
        )
        pivots = (
            self._prefixes.groupBy("shingle")
            .agg(pivot, count("*").alias("n"))
            .filter("n > 1")
        )
        pairs = skew_join(self._prefixes, self._scratch.table(pivots), ["shingle"])
        return self._promising(pairs.filter("entry.node != other.node"))

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs, without self-joining a shingle's largest component."""
        entries = self._scratch.table(
            self._prefixes.withColumn("node", col("entry.node")).join(
                components, "node"
            )
        )
        stats = entries.groupBy("shingle", "component").agg(
            expr("count(*) n"), expr("min(entry.size) least")
        )
        aggs = (
            "max(struct(n, component)).component AS largest",
            "min(least) AS least",
            "count(*) AS classes",
        )
        shared_shingles = self._scratch.table(
            stats.groupBy("shingle").agg(*map(expr, aggs)).filter("classes > 1")
        )
        candidates = self._scratch.table(
            skew_join(entries, shared_shingles, ["shingle"]).filter(
                "entry.reach >= least"
            )
        )
        right = candidates.selectExpr(
            "shingle", "entry AS other", "component AS other_component"
        )
        pairs = skew_join(
            candidates.filter("component != largest"),
            right,
            ["shingle"],
            many_to_many=True,
        )
        return self._promising(
            pairs.filter("other_component = largest OR other_component > component")
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the similarity threshold, with their `overlap` summed across segments."""
        left = self._segments.selectExpr(
            "node AS a", "fragment", "segment AS segment_a"
        )
        right = self._segments.selectExpr(
            "node AS b", "fragment", "segment AS segment_b"
        )
        pair_fragments = pairs.withColumn(
            "fragment", explode(lit(list(range(FRAGMENTS))))
        )
        segment_pairs = skew_join(
            skew_join(pairs, left, ["a"]),
            right,
            ["b", "fragment"],
            keys_like=pair_fragments,
        )
        overlap = F.sum(F.size(array_intersect("segment_a", "segment_b"))).alias(
            "overlap"
        )
        pair_overlaps = segment_pairs.groupBy("a", "b", "sizes").agg(overlap)
        return pair_overlaps.filter(
            f"{self._whole} * overlap >= {self._part} * (sizes - overlap)"
        )

    def _profiles(self, docs: DataFrame, words: int) -> DataFrame:
        blocks = token_blocks(self._scratch, docs)
        size = total_size(blocks)
        order = _GlobalShingleOrder(
            create_exchange(blocks, size),
            words,
            self._part,
            self._whole,
            size.bit_length() + 6,
        )
        log_freqs = order.exchange.send(blocks, order.holders).answered(
            _log_frequencies
        )
        profiles = self._scratch.table(
            apply_responses(blocks, log_freqs, order.profiles, PROFILE_SCHEMA)
        )
        self._scratch.release(blocks)
        return profiles

    def _prefix_entries(self) -> DataFrame:
        """Build the prefix index: one row per `shingle` that could be the first a set shares with a similar set.

        The overlap cannot exceed the number of shingles from that position on, which gives `reach`, an upper bound
        on the other set's size.
        """
        min_overlap = f"({self._part} * size + {self._whole - 1}) div {self._whole}"
        prefix = f"posexplode(slice(shared, 1, int(size(shared) - {min_overlap} + 1))) AS (place, shingle)"
        entries = self.sets.selectExpr(
            "node", "size", *PARITIES, "size(shared) AS n_shared", prefix
        )
        max_other_size = f"(n_shared - place) * {self._part + self._whole}L div {self._part} - size AS reach"
        fields = ", ".join(
            ["node", "size", max_other_size, "size - n_shared AS unshared", *PARITIES]
        )
        return entries.selectExpr("shingle", f"struct({fields}) AS entry")

    def _promising(self, pairs: DataFrame) -> DataFrame:
        """Prune (`entry`, `other`) pairs with the length, positional and parity filters, then deduplicate them."""
        hamming_distance = " + ".join(
            f"bit_count(entry.{name} ^ other.{name})" for name in PARITIES
        )
        bounds = pairs.filter(
            "entry.size <= other.reach AND other.size <= entry.reach"
        ).selectExpr(
            "entry.node AS a",
            "other.node AS b",
            "entry.size + other.size AS sizes",
            f"entry.unshared + other.unshared + {hamming_distance} AS differing",
        )
        candidates = bounds.filter(
            f"{self._whole} * (sizes - differing) >= {self._part} * (sizes + differing)"
        )
        return self._scratch.table(candidates.drop("differing").distinct())

    def _cut_into_fragments(self) -> DataFrame:
        """Return each set's non-empty `segment` per `fragment`, splitting at approximate quantiles to balance load."""
        quantiles = [i / FRAGMENTS for i in range(1, FRAGMENTS)]
        shingles = self.sets.select(explode("shared").alias("shingle"))
        boundaries = [
            -1,
            *(
                shingles.agg(percentile_approx("shingle", quantiles, 100)).first()[0]
                or []
            ),
            2**63 - 1,
        ]
        segment_exprs = ", ".join(
            f"filter(shared, s -> s > {low} AND s <= {high})"
            for low, high in pairwise(boundaries)
        )
        segments = self.sets.selectExpr(
            "node", f"posexplode(array({segment_exprs})) AS (fragment, segment)"
        )
        return segments.filter("size(segment) > 0")


@dataclass(frozen=True)
class _GlobalShingleOrder:
    """Orders shingles by frequency, then hash. Frequency is counted per slot, the top `slot_bits` bits of the hash.

    Slot collisions overestimate frequencies but do not affect correctness: any order is valid as long as all sets
    use it, and a shingle whose slot has a count of one is guaranteed to occur in only one set.
    """

    exchange: Exchange
    words: int
    part: int
    whole: int
    slot_bits: int

    def holders(self, *tokens: np.ndarray) -> Arrays:
        routing_keys, slots, slot_indexes = self._slots(self._sets(*tokens)[1])
        return routing_keys, slots, np.bincount(slot_indexes)

    def profiles(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute each document's set size, digest, parities and sorted `shared` shingles.

        `shared` is empty if the document shares too few shingles to meet the threshold.
        """
        docs = block["docs"][0].values
        doc_indexes, hashes = self._sets(*unpack(block["data"][0]))
        routing_keys, _, slot_indexes = self._slots(hashes)
        log_freqs = (
            self.exchange.in_order(routing_keys, responses)[0][slot_indexes]
            if len(hashes)
            else slot_indexes
        )
        sizes = np.bincount(doc_indexes, minlength=len(docs))
        digests = np.zeros((len(DIGEST), len(docs)), np.uint64)
        for digest, terms in zip(digests, (mix64(hashes), mix64(~mix64(hashes)))):
            np.add.at(digest, doc_indexes, terms)

        shared_counts = np.bincount(doc_indexes[log_freqs > 0], minlength=len(docs))
        shared_counts[self.whole * shared_counts < self.part * sizes] = 0
        mask = (log_freqs > 0) & (shared_counts > 0)[doc_indexes]
        shared = log_freqs[mask].astype(np.int64) << 57 | (
            hashes[mask] >> np.uint64(7)
        ).astype(np.int64)
        sort_segments(shared, shared_counts[shared_counts > 0])
        parities = np.zeros(len(PARITIES) * len(docs), np.int64)
        np.bitwise_xor.at(
            parities,
            (shared >> 6) % len(PARITIES) * len(docs) + doc_indexes[mask],
            1 << (shared & 63),
        )
        columns = zip(
            ["size", *DIGEST, *PARITIES],
            [sizes, *digests.view(np.int64), *parities.reshape(-1, len(docs))],
        )
        shared_lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(shared_counts)).astype(np.int32), shared
        )
        return pa.table({"doc": docs, "shared": shared_lists, **dict(columns)})

    def _sets(
        self, lengths: np.ndarray, word_indexes: np.ndarray, word_hashes: np.ndarray
    ) -> Arrays:
        """Return the document index and hash of each distinct shingle per document. Short documents are padded."""
        counts = np.where(lengths > 0, np.maximum(lengths - self.words + 1, 1), 0)
        starts = segment_offsets(counts + self.words - 1)
        padded = np.zeros(starts[-1] + counts[-1] + self.words, np.uint64)
        padded[ranges(starts, lengths)] = word_hashes[word_indexes]
        hashes = ngram_hashes(padded, self.words)[ranges(starts, counts)]
        sort_segments(hashes, counts)
        doc_indexes = np.repeat(np.arange(len(counts)), counts)
        is_first_occurrence = change_mask(doc_indexes, hashes)
        return doc_indexes[is_first_occurrence], hashes[is_first_occurrence]

    def _slots(self, hashes: np.ndarray) -> Arrays:
        """Return the routing keys and ids of the distinct slots, and each hash's index into them."""
        unused_bits = np.uint64(max(0, 64 - self.slot_bits))
        distinct_indexes, slot_indexes = distinct_rows(hashes >> unused_bits)
        slots = hashes[distinct_indexes] >> unused_bits
        return slots << unused_bits, slots, slot_indexes


def _log_frequencies(slots: np.ndarray, counts: np.ndarray) -> Arrays:
    """Return log2 of each slot's total count, rounded up. A value of 0 means the slot is not shared."""
    slot_indexes = distinct_rows(slots)[1]
    return [
        np.frexp(np.bincount(slot_indexes, counts) - 1)[1].astype(np.uint8)[
            slot_indexes
        ]
    ]
