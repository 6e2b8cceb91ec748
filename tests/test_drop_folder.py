"""Tests that reading CSV files in byte ranges produces the same records as reading them sequentially."""

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_sorted_rows, table, write_files
from tillstar.sources.archive import extract_archive
from tillstar.sources.drop_folder import DropFolder

# Concatenated at random to generate CSV test input, much of it with deliberately malformed quoting.
CSV_FRAGMENTS = [
    "a",
    "é",
    ",",
    ",",
    '"',
    '"',
    '""',
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
]


def parse_csv_sequentially(text: str) -> list[list[str]]:
    return [
        row
        for row in list(
            csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        )[1:]
        if row
    ]


@pytest.mark.parametrize("range_bytes", [3, 11, 1000])
def test_records_are_independent_of_range_size(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)
    boms = rng.choices(["", "\ufeff"], k=min(400, 6 * range_bytes))
    texts = [
        bom + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 40))) for bom in boms
    ]
    files = {f"mock_data ({i}).csv": text for i, text in enumerate(texts)}
    records_df = (
        DropFolder(spark, write_files(tmp_path, files), range_bytes)
        .scan()
        .records(["cells"])
    )
    actual = [
        row[1:] for row in collect_sorted_rows(records_df, "seq", "file_path", "cells")
    ]
    assert actual == [
        (name, cells)
        for name, text in files.items()
        for cells in parse_csv_sequentially(text)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_records_are_numbered_across_ranges_and_files(spark, tmp_path):
    rng = random.Random(3)
    files = {
        f"mock_data ({i}).csv": "".join(rng.choices(CSV_FRAGMENTS, k=400))
        for i in range(12)
    }
    expected = [
        (name, record_no, cells)
        for name in files
        for record_no, cells in enumerate(parse_csv_sequentially(files[name]), 1)
    ]
    records_df = (
        DropFolder(spark, write_files(tmp_path, files), range_bytes=9)
        .scan()
        .records(["cells"])
    )
    assert collect_sorted_rows(
        records_df, "seq", "file_path", "record_no", "cells"
    ) == [(seq, *record) for seq, record in enumerate(expected, 1)]


def test_large_file_is_read_in_parallel(spark, tmp_path):
    text = "id,store_name\n" + "".join(f'{i},"two\nlines"\n' for i in range(1, 5001))
    records_df = (
        DropFolder(spark, write_files(tmp_path, {"mock_data.csv": text}), 1000)
        .scan()
        .records(["id"])
    )
    with_partition_id_df = records_df.withColumn("task", spark_partition_id())
    n_in_order, n_partitions = with_partition_id_df.selectExpr(
        "count_if(id = seq)", "count(DISTINCT task)"
    ).first()
    assert n_in_order == 5000
    assert n_partitions >= min(4, spark.sparkContext.defaultParallelism)


def test_files_are_ordered_by_number_then_name(spark, tmp_path):
    ordered = [
        "MOCK_DATA (0).csv",
        "MOCK_DATA.csv",
        "mock_data.csv",
        "mock_data (2).CSV",
        "old (3) mock_data (7).csv",
    ]
    ordered += [
        "mock_data (v2) (007).csv",
        "MOCK_DATA (10).csv",
        "mock_data_extra.csv",
        "mock_data (1000).csv",
    ]
    ignored = ["mock_data.txt", "other.csv", "sub/mock_data.csv"]
    manifest_df = DropFolder(
        spark, write_files(tmp_path, dict.fromkeys(ordered + ignored, ""))
    ).manifest()
    assert collect_sorted_rows(
        manifest_df, "read_position", "file_path", "selected"
    ) == [
        *((None, name, False) for name in ignored),
        *((position, name, True) for position, name in enumerate(ordered, 1)),
    ]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "mock_data (1).csv": '\ufeffid,store_name\r\n1,"a,""b""\\\nc"\r\n\r\n2\r\n,\r\n3,d,surplus',
        "mock_data (2).csv": "store_name,ID,store_name\nfirst,4, last \n",
    }
    records_df = (
        DropFolder(spark, write_files(tmp_path / "drop folder %20", files))
        .scan()
        .records(["id", "store_name"])
    )
    assert collect_sorted_rows(records_df, "seq", "id", "store_name", "cell_count") == [
        (1, "1", 'a,"b"\\\nc', 2),
        (2, "2", None, 1),
        (3, None, None, 2),
        (4, "3", "d", 3),
        (5, None, " last ", 3),
    ]


def test_reads_files_with_names_spark_would_skip(spark, tmp_path):
    names = [
        ".mock_data (1).csv",
        "_mock_data+ (2).csv",
        "mock_data (3) 12:00.csv",
        "mock_data (4) [a]*{b}?.csv",
    ]
    records_df = (
        DropFolder(spark, write_files(tmp_path, dict.fromkeys(names, "id\n1\n")))
        .scan()
        .records(["id"])
    )
    assert collect_sorted_rows(records_df, "seq", "file_path", "id") == [
        (seq, name, "1") for seq, name in enumerate(names, 1)
    ]


def test_corrupt_file_fails_new_scan_without_affecting_earlier_scan(spark, tmp_path):
    scan = DropFolder(
        spark, write_files(tmp_path, {"mock_data.csv": "id\n1\n2\n"})
    ).scan()
    (tmp_path / "mock_data.csv").write_bytes(b"id\n\xff\n2\n")
    assert collect_sorted_rows(scan.records(["id"]), "id") == [("1",), ("2",)]
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="mock_data.csv is not UTF-8"
    ):
        DropFolder(spark, str(tmp_path)).scan()


def test_extract_archive_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a path inside"):
        extract_archive(
            table(spark, "file_path string, file_text string", [("../out.csv", "")]),
            str(tmp_path / "files"),
        )
    assert not (tmp_path / "out.csv").exists()


def test_extract_archive_is_idempotent_and_never_overwrites(spark, tmp_path):
    folder = write_files(tmp_path / "files", {"a.csv": "id"})
    extract_archive(
        table(spark, "file_path string, file_text string", [("a.csv", "id")]), folder
    )
    with pytest.raises(PythonException, match="exists with other content"):
        extract_archive(
            table(spark, "file_path string, file_text string", [("a.csv", "ID")]),
            folder,
        )
    assert (tmp_path / "files" / "a.csv").read_text() == "id"
