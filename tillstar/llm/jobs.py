"""Jobs that run each corpus operator on its full input table, replacing long outputs with digests.

`data_dir` contains the tables `documents`, `labels`, `benchmark` and `pages` as `<name>.parquet`.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, lit, sha2

from tillstar.llm import classifier, quality_rules
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.flow import Source
from tillstar.llm.html_extraction import extract_main_text
from tillstar.llm.jaccard import similarity_classes
from tillstar.llm.language_model import KatzModel
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.mixing import Mixture
from tillstar.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tillstar.llm.substring_dedup import deduplicate_substrings
from tillstar.operators.joins import skew_join
from tillstar.runtime import materialized, repartition_if_small, new_work_dir

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
MIN_QUALITY_SCORE = 0.3
# Certifying a language's cutoffs takes about 100 good holdout documents, which corresponds to about 50 in the
# split that proposes the cutoffs.
POOL_LANGUAGES_BELOW = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Folds are assigned by a hash of `doc_id`."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(0)


def default_source_targets(mixture: Mixture) -> dict[Source, float]:
    """Allocate 1.5 times the total word count across the sources, cycling through the weights 3, 1, 2 in order."""
    return mixture.targets(
        dict(zip(mixture.source_sizes, cycle(SOURCE_WEIGHTS))), MIX_SHARE, MAX_EPOCHS
    )


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the `score` of a classifier trained on `labels.quality`, holding out one of five folds."""
    train_labels = labels.filter(~held_out(5)).select(
        "doc_id", col("quality").alias("label")
    )
    return classifier.score(docs, classifier.train(docs, train_labels))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that also occurs at an earlier offset in the corpus."""
    deduplicated = deduplicate_substrings(
        read_documents(spark, data_dir), min_bytes=100
    )
    summary_exprs = "bigint(size(removed)) AS n_spans", "sha2(kept, 256) AS kept_sha256"
    return deduplicated.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines that occur in three or more documents, keeping them only in the last one."""
    deduplicated = drop_repeated_lines(
        read_documents(spark, data_dir), min_documents=3, min_length=20
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture selects per document, with its source's size and target."""
    mixture = Mixture(read_documents(spark, data_dir))
    targets = default_source_targets(mixture)
    totals = [
        ([source], size, targets[source])
        for source, size in mixture.source_sizes.items()
    ]
    sources = materialized(
        spark.createDataFrame(
            totals, "pattern array<string>, source_size bigint, target double"
        )
    )
    selected = mixture.select(targets, MAX_EPOCHS).select(
        "doc_id", "size", "taken", array("source").alias("pattern")
    )
    return skew_join(selected, sources, ["pattern"]).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz backoff bigram model trained on nine of ten folds."""
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out(10))
    model_path = new_work_dir(spark, "language-model")
    scored = KatzModel.train_and_score(docs, ~col("held_out"), model_path, order=2)
    train_tokens = (
        lit(KatzModel(spark, model_path).summary.tokens)
        .cast("bigint")
        .alias("train_tokens")
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"), "page_id")
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules calibrated to a false rejection rate of at most 5% per language.

    Languages with too few labels for an individual guarantee are pooled into one stratum.
    """
    metrics = materialized(
        quality_rules.add_quality_metrics(read_documents(spark, data_dir)).drop("text")
    )
    labels = read_corpus_table(spark, data_dir, "labels")
    thresholds = quality_rules.calibrate_cutoffs(
        metrics, labels, stratum="lang", pool_below=POOL_LANGUAGES_BELOW
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_rules.apply_cutoffs(metrics, thresholds, "lang").select(
        "doc_id", *count_cols, "base_failed", "kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts by kind and a digest of the plaintext ones."""

    def format_spans(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    scanned = find_secrets(read_documents(spark, data_dir))
    secrets = scanned.selectExpr(
        "doc_id", "secrets", "filter(secrets, s -> size(s.layers) = 0) AS plain"
    )
    count_exprs = (
        f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in SECRET_PATTERNS
    )
    summary_exprs = (
        f"sha2({format_spans('plain')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )
    return secrets.selectExpr("doc_id", *count_exprs, *summary_exprs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, classifying scores of 0.3 or higher as good."""
    scored = with_quality_score(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", predicted)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components using a Jaccard threshold of 0.85 on four-word shingles."""
    components = similarity_classes(
        read_documents(spark, data_dir), words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a ten-word benchmark match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )
