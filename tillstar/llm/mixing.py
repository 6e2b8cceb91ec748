"""Sample documents to match target source weights, allowing a document to belong to multiple sources.

Spark aggregates word counts by membership pattern, the set of sources a document belongs to. A min-cost flow over
these totals fills each source's quota with minimal repetition. Spark then sorts each pattern's documents in a
seeded order, repeated every epoch, and uses cumulative word offsets to split them into the flow's allocations.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    min_by,
    regexp_count,
    shiftright,
    transform,
    xxhash64,
)

from tillstar.llm.documents import WORD, join_results, doc_key, text_or_empty
from tillstar.llm.flow import Pattern, Source, capped_targets, min_cost_max_flow
from tillstar.runtime import materialized, get_shuffle_partitions

RANGES_PER_TASK = 4
PLAN_SCHEMA = "pattern array<string>, pattern_size bigint, amount bigint, cuts array<struct<source:string,end:bigint>>"


class Mixture:
    """Document word counts and source memberships, computed once and reused across samples.

    `sources` is an array column of source names and defaults to `array(source)`; null is a valid name. A document
    that appears in multiple rows belongs to the union of their sources. Null or empty text has size 0 and is never
    sampled. Only one total per pattern is collected to the driver; exceeding `max_patterns` raises `ValueError`.
    """

    def __init__(
        self,
        docs: DataFrame,
        sources: Column | None = None,
        max_patterns: int = 100_000,
    ):
        sources = array("source") if sources is None else coalesce(sources, array())
        size = regexp_count(text_or_empty(), lit(WORD)).cast("bigint").alias("size")
        doc_sizes = docs.select(
            doc_key(), size, sources.cast("array<string>").alias("sources")
        )
        pattern = array_sort(array_distinct(flatten(collect_set("sources")))).alias(
            "pattern"
        )
        self._docs = docs
        self._sized = materialized(doc_sizes.groupBy("doc", "size").agg(pattern))
        totals = (
            self._sized.groupBy("pattern")
            .sum("size")
            .orderBy("pattern")
            .take(max_patterns + 1)
        )
        if len(totals) > max_patterns:
            raise ValueError(
                f"The documents have more than max_patterns = {max_patterns} sets of sources."
            )
        self.pattern_sizes: dict[Pattern, int] = {
            tuple(pattern): size for pattern, size in totals
        }

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Word count per source, sorted by name in code point order with null last."""
        sizes = Counter()
        for pattern, size in self.pattern_sizes.items():
            sizes.update(dict.fromkeys(pattern, size))
        return {
            source: sizes[source]
            for source in sorted(sizes, key=lambda name: (name is None, name))
        }

    def targets(
        self, weights: Mapping[Source, float], fraction: float, max_epochs: int
    ) -> dict[Source, float]:
        """Allocate `fraction` of the total word count by weight, capping each source at `max_epochs` times its size."""
        limits = {
            source: max_epochs * size for source, size in self.source_sizes.items()
        }
        return capped_targets(
            limits, weights, fraction * sum(self.pattern_sizes.values())
        )

    def select(
        self, targets: Mapping[Source, float], max_epochs: int, seed: int = 0
    ) -> DataFrame:
        """Return the documents with `size`, `taken` (words sampled across copies) and `taken_for` (source per copy).

        Documents are sampled whole, at most `max_epochs` times, and each pattern's total is within half a
        document of its allocation. Sampling depends on the seed and document ids, not on partitioning or row order.
        """
        copies = _assign_copy_counts(
            self._on_tape(self._plan(targets, max_epochs), seed), max_epochs
        )

        def source_for_epoch(epoch: Column) -> Column:
            midpoint = epoch * col("pattern_size") + col("start") + col("size") / 2
            remaining_cuts = F.filter(
                "cuts",
                lambda cut: (cut["end"] > midpoint) | (cut["end"] == col("amount")),
            )
            return remaining_cuts[0]["source"]

        copy_sources = transform(
            array_repeat(lit(0), col("copies")),
            lambda _, epoch: source_for_epoch(epoch),
        )
        sampled_words = (col("copies") * col("size")).alias("taken")
        return join_results(
            self._docs,
            materialized(
                copies.select(
                    "doc", "size", sampled_words, copy_sources.alias("taken_for")
                )
            ),
        )

    def _plan(self, targets: Mapping[Source, float], max_epochs: int) -> DataFrame:
        """Return each pattern's `amount` (words to sample) and `cuts` (the end offset of each source's allocation)."""
        quotas = {source: round(target) for source, target in targets.items()}
        rows = [
            (
                list(pattern),
                self.pattern_sizes[pattern],
                flow.total(),
                list(zip(flow, accumulate(flow.values()))),
            )
            for pattern, flow in min_cost_max_flow(
                self.pattern_sizes, quotas, max_epochs
            ).items()
        ]
        return self._docs.sparkSession.createDataFrame(rows, PLAN_SCHEMA)

    def _on_tape(self, plan: DataFrame, seed: int) -> DataFrame:
        """Join the plan and add `start`, each document's word offset within its pattern in the seeded order.

        The sort key is bucketed into roughly equal ranges so that no single task sorts an entire pattern.
        """
        bucket_bits = (
            RANGES_PER_TASK * get_shuffle_partitions(plan.sparkSession)
        ).bit_length()
        sort_key = xxhash64(lit(seed), "doc")
        bucketed_docs = self._sized.withColumns(
            {"draw": sort_key, "stretch": shiftright(sort_key, 64 - bucket_bits)}
        )
        buckets = (
            bucketed_docs.groupBy("pattern", "stretch")
            .agg(F.sum("size").alias("size"))
            .join(plan, "pattern")
        )
        offsets = buckets.withColumn(
            "offset", _cumulative_word_offset(["pattern"], ["stretch"])
        ).drop("size")
        start = col("offset") + _cumulative_word_offset(
            ["pattern", "stretch"], ["draw", "doc"]
        )
        return materialized(
            bucketed_docs.join(offsets, ["pattern", "stretch"]).withColumn(
                "start", start
            )
        )


def _cumulative_word_offset(partition_cols: list[str], order: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _assign_copy_counts(doc_offsets: DataFrame, max_epochs: int) -> DataFrame:
    """Add `copies`: the whole copies that fit within `amount`, plus one for the document that best fills the gap."""
    base_copies = doc_offsets.selectExpr(
        "*",
        "if(size = 0, 0, (amount + pattern_size - start - size) div pattern_size) AS fit",
    )
    gaps = base_copies.groupBy("pattern").agg(
        expr("first(amount) - sum(fit * size) AS gap")
    )
    eligible_docs = base_copies.filter(
        f"size > 0 AND fit < {max_epochs} AND fit * pattern_size <= amount"
    )
    first_doc_by_size = eligible_docs.groupBy("pattern", "size").agg(
        min_by("doc", "start").alias("doc")
    )
    candidates = first_doc_by_size.join(gaps, "pattern").filter("abs(size - gap) < gap")
    best_fit_docs = candidates.groupBy("pattern").agg(
        expr("min_by(doc, struct(abs(size - gap), size)) AS doc")
    )
    with_extras = base_copies.join(
        best_fit_docs.selectExpr("doc", "1 AS extra"), "doc", "left"
    )
    return with_extras.selectExpr("*", "int(fit + coalesce(extra, 0)) AS copies")
