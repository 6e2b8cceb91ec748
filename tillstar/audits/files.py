"""Audits for data quality issues in the drop folder that a load would not report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    count,
    expr,
    lit,
)

from tillstar.functions.file_names import file_sort_key, is_data_file
from tillstar.model import EVENT_FIELDS
from tillstar.operators.joins import skew_join
from tillstar.plans.ingest import restore_drop_folder
from tillstar.runtime import checkpoint_reliably
from tillstar.sources.drop_folder import CsvScan
from tillstar.sources.tables import read_table


def profile_file_structure(scan: CsvScan) -> DataFrame:
    """Count records with fewer or more cells than the header and list missing and unknown columns, per file."""
    expected_fields = lit(list(EVENT_FIELDS))
    unknown_columns = F.filter(
        "header", lambda name: ~array_contains(expected_fields, name)
    )
    width_counts = scan.records([]).groupBy("file_path", "cell_count").count()
    files = (
        scan.files()
        .select("file_path", "header", "records")
        .join(width_counts, "file_path", "left")
    )
    return (
        files.groupBy("file_path", "header", "records")
        .agg(
            expr("sum(if(cell_count < size(header), count, 0)) AS short_records"),
            expr("sum(if(cell_count > size(header), count, 0)) AS long_records"),
        )
        .withColumn(
            "missing_fields", array_join(array_except(expected_fields, "header"), "|")
        )
        .withColumn("unknown_columns", array_join(unknown_columns, "|"))
        .drop("header")
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return data files whose content duplicates an earlier file. Digests are shuffled instead of file contents."""
    digests = checkpoint_reliably(
        files.filter(is_data_file()).selectExpr(
            "file_path",
            "sha2(file_text, 256) AS digest",
            "bigint(octet_length(file_text)) AS file_bytes",
        )
    )
    original_path = F.min(file_sort_key())["name"].alias("original_path")
    digest_groups = digests.groupBy("digest").agg(
        original_path, count("*").alias("copies")
    )
    duplicates = skew_join(
        digests, digest_groups.filter("copies > 1"), ["digest"]
    ).filter("file_path != original_path")
    return duplicates.select("file_path", "original_path", "file_bytes")


def csv_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit data files for header or column count mismatches that would cause silent data loss."""
    return profile_file_structure(restore_drop_folder(spark, data_dir).scan())


def csv_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files delivered under different names, whose sales would be double-counted."""
    return find_duplicate_files(read_table(spark, data_dir, "csv_files"))
