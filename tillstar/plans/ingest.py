"""Drop folder ingestion: file selection, read order and record parsing."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.model import EVENT_FIELDS
from tillstar.sources.archive import extract_archive
from tillstar.sources.drop_folder import DropFolder
from tillstar.sources.tables import read_table
from tillstar.workspace import Workspace


def restore_drop_folder(spark: SparkSession, data_dir: str) -> DropFolder:
    """Extract the files archived in the `csv_files` table and return them as a drop folder."""
    path = Workspace(spark, "drop-folder").path("files")
    return DropFolder(
        spark, extract_archive(read_table(spark, data_dir, "csv_files"), path)
    )


def csv_file_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales data files in the drop folder, with their sizes."""
    return restore_drop_folder(spark, data_dir).data_files()


def csv_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the drop folder, whether it is selected, and its position in the read order."""
    return restore_drop_folder(spark, data_dir).manifest()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record of every data file as an array of cells, without mapping them to header names."""
    return (
        restore_drop_folder(spark, data_dir)
        .scan()
        .records(["cells"])
        .select("file_path", "record_no", "cells")
    )


def ingest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's position in the arrival order, which determines the latest row per dimension key."""
    return restore_drop_folder(spark, data_dir).scan().order()


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all records into one table of the 50 fields, mapping columns by each file's header. Empty cells are null."""
    return (
        restore_drop_folder(spark, data_dir)
        .scan()
        .records()
        .selectExpr("file_path", "record_no", *EVENT_FIELDS)
    )
