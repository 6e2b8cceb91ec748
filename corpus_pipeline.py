"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source weighting.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. `sf_dir` is the
directory containing the `documents`, `labels` and `benchmark` Parquet tables. Nulls, duplicate rows and empty
tables are handled as described in `tillstar.llm.documents`, and extra columns pass through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, sequence, size

from tillstar.functions.costly import prevent_filter_pushdown
from tillstar.llm import jobs
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.documents import WORD, deduplicate_documents
from tillstar.llm.jaccard import similarity_classes
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.mixing import Mixture
from tillstar.runtime import repartition_if_small
from tillstar.scratch import ScratchSpace

DOCUMENT_COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no usable labels, keep all documents."""
    labels = jobs.read_corpus_table(spark, sf_dir, "labels")
    meets_threshold = prevent_filter_pushdown(col("score")) >= jobs.MIN_QUALITY_SCORE
    return _apply_preserving_columns(
        docs, lambda df: jobs.with_quality_score(df, labels).filter(meets_threshold)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents and recompute `n_chars`.

    Documents that lose all their words are dropped. Null text becomes an empty string.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        deduped_df = drop_repeated_lines(df).filter(
            (col("n_dropped") == 0) | col("text").rlike(WORD)
        )
        return deduped_df.withColumn("n_chars", length("text").cast("bigint"))

    return _apply_preserving_columns(docs, deduplicate_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest `doc_id`.

    Clusters are connected components of pairs with Jaccard similarity of at least 0.8 on five-word shingles.
    """

    def select_representatives(df: DataFrame) -> DataFrame:
        return deduplicate_documents(
            similarity_classes(df, words=5, threshold=0.8).filter("is_representative")
        )

    return _apply_preserving_columns(docs, select_representatives)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    benchmark = jobs.read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the default source mix, with one row per sampled copy of a document, numbered from 0 in `epoch`."""

    def sample_and_explode(df: DataFrame) -> DataFrame:
        mixture = Mixture(df)
        sampled_df = deduplicate_documents(
            mixture.select(
                jobs.default_source_targets(mixture), jobs.MAX_EPOCHS
            ).filter("taken > 0")
        )
        return sampled_df.withColumn(
            "epoch", explode(sequence(lit(0), size("taken_for") - 1))
        )

    return _apply_preserving_columns(docs.drop("epoch"), sample_and_explode, "epoch")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results in the shared scratch directory."""
    with ScratchSpace(spark) as scratch:
        docs, previous_outputs = jobs.read_corpus_table(spark, sf_dir, "documents"), []
        for _, stage in STAGES[:-1]:
            docs = scratch.table(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return scratch.result(STAGES[-1][1](spark, docs, sf_dir))


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], *added_columns: str
) -> DataFrame:
    """Apply `transform` with extra columns temporarily aliased so that its output columns cannot overwrite them."""
    aliases = [
        name if name in DOCUMENT_COLUMNS else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        transform(repartition_if_small(docs.toDF(*aliases), "doc_id"))
        .select(*aliases, *added_columns)
        .toDF(*docs.columns, *added_columns)
    )
