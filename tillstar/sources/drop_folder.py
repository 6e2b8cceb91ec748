"""Parallel, order-preserving reader for a drop folder of point-of-sale CSV files. Parsing runs entirely in the JVM.

Spark's CSV source is unsuitable for these files. Multiline cells force it to read each file in a single task,
regardless of size; it maps columns by position, while the headers vary; and it exposes neither record numbers nor
cell counts. Instead, the text source divides the files into splits (`ranges`), and each line is annotated with its
quote state transitions. These annotations alone determine each split's initial quote state, record count and
record numbers, so the splits can then be parsed independently. Counting records for both possible initial states
follows Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (SIGMOD 2019).
"""

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    first,
    is_valid_utf8,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    raise_error,
    reverse,
    size,
    substr,
    transform,
    url_decode,
    when,
    xxhash64,
)

from tillstar.files import Folder
from tillstar.functions.costly import prevent_filter_pushdown
from tillstar.functions.csv_text import (
    split_cells,
    ends_in_quotes,
    is_blank,
    split_lines,
)
from tillstar.functions.file_names import file_sort_key, is_data_file
from tillstar.model import EVENT_FIELDS
from tillstar.operators.ordered import with_running_totals
from tillstar.runtime import materialized, session_settings, new_work_dir

SPLIT_BYTES = 32 << 20
MIN_SPLIT_BYTES = 1 << 20
BYTES_PER_TASK = 128 << 20
LINEAGE_COLUMNS = ["seq", "range_id", "file_path", "record_no"]

# Spark's file sources skip names starting with "." or "_", and Hadoop cannot open names containing a colon.
_UNREADABLE_NAME_PATTERN = re.compile(r"[._]|.*:")
_COPY_PREFIX = "copy-"


@dataclass(frozen=True)
class CsvScan:
    """A snapshot of CSV files at scan time. `seq` numbers their records by file order, then position in the file."""

    names: DataFrame
    lines: DataFrame
    ranges: DataFrame
    range_bound: int
    tasks: int

    def files(self) -> DataFrame:
        """Return each file's `header` and record count (`records`)."""
        counts_df = self.ranges.groupBy("file_path", "header").agg(
            F.sum("records").alias("records")
        )
        files_df = self.names.join(counts_df, "file_path", "left").fillna(0)
        return files_df.withColumn("header", coalesce("header", array()))

    def order(self) -> DataFrame:
        """Return `file_path`, `record_no` and `seq` for every record, using split metadata only."""
        splits_df = self.ranges.filter("records > 0").repartition(
            self.tasks, "range_id"
        )
        numbered_df = splits_df.selectExpr(
            "*", "explode(sequence(1L, records)) AS place"
        )
        return numbered_df.selectExpr(
            "file_path",
            "records_before + place AS record_no",
            "seq_before + place AS seq",
        )

    def records(self, columns: Iterable[str] = EVENT_FIELDS) -> DataFrame:
        """Return each record's lineage columns, `cell_count` and requested fields, mapped by its file's header.

        For duplicate header names, the last occurrence is used. Empty and missing cells are null. The special
        columns `cells` and `record_text` return the whole record, as an array and as raw text respectively.
        """
        columns = list(columns)
        fields = [name for name in columns if name not in ("cells", "record_text")]
        reverse_positions = transform(
            lit(fields), lambda name: array_position(reverse("header"), name)
        )
        indices = transform(
            reverse_positions,
            lambda pos: when(pos > 0, (size("header") - pos).cast("int")),
        )
        splits_df = self.ranges.withColumn(
            "places", indices if fields else lit(None)
        ).drop("header")
        text_df = self._record_texts().join(splits_df, "range_id")
        full_df = text_df.withColumn(
            "text", expr("if(place = records, concat(text, coalesce(tail, '')), text)")
        )
        raw_text = expr(
            "if(records_before + place = unended_record, left(text, length(text) - 1), text)"
        )
        parsed_df = full_df.withColumn("record_text", raw_text).withColumn(
            "cells", prevent_filter_pushdown(split_cells(col("record_text")))
        )
        exprs = {
            name: f"nullif(get(cells, places[{index}]), '') AS `{name}`"
            for index, name in enumerate(fields)
        }
        lineage = (
            "seq_before + place AS seq",
            "range_id",
            "file_path",
            "records_before + place AS record_no",
        )
        return parsed_df.selectExpr(
            *lineage,
            "size(cells) AS cell_count",
            *(exprs.get(name, name) for name in columns),
        )

    def numbered_after(self, seq: int) -> "CsvScan":
        """Return a copy whose sequence numbers start at `seq + 1` instead of 1."""
        return replace(
            self, ranges=self.ranges.withColumn("seq_before", col("seq_before") + seq)
        )

    def _record_texts(self) -> DataFrame:
        """Concatenate each split's lines into records. `place` is the record's 1-based position in the split."""
        prefix_ends_df = self.ranges.select("range_id", "lead_end")
        lines_df = self.lines.repartition(self.tasks, "range_id").join(
            prefix_ends_df, "range_id"
        )
        window = Window.partitionBy("range_id").orderBy("line_no")
        content_df = _with_quote_state(
            lines_df.filter("line_no > lead_end"), window
        ).filter("in_quotes OR NOT blank")
        numbered_df = content_df.withColumn(
            "place", count_if(~col("in_quotes")).over(window)
        )
        record_text = expr(
            "array_join(sort_array(collect_list(struct(line_no, line))).line, '') AS text"
        )
        return numbered_df.groupBy("range_id", "place").agg(record_text)


class DropFolder:
    """A folder's top-level files, listed at construction time."""

    def __init__(self, spark: SparkSession, path: str, range_bytes: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._range_bytes = range_bytes
        self.files = self._listing(recursive=False)

    def data_files(self) -> DataFrame:
        """Return `file_path` and `file_bytes` for the sales data files."""
        return self.files.filter(is_data_file())

    def manifest(self) -> DataFrame:
        """List all files recursively, with a `selected` flag and the `read_position` of each selected file."""
        files_df = self._listing(recursive=True).withColumns(
            {"selected": is_data_file(), "order": file_sort_key()}
        )
        ranked_df = with_running_totals(
            files_df, ["selected"], ["order"], {"place": lit(1)}, files_df.count()
        )
        return ranked_df.select(
            "file_path",
            "selected",
            when(col("selected"), col("place")).alias("read_position"),
        )

    def scan(
        self,
        files_df: DataFrame | None = None,
        keep: Callable[[DataFrame], DataFrame] = materialized,
    ) -> CsvScan:
        """Read all data files, or a subset of `data_files`, in one pass. `keep` materializes the scan's DataFrames."""
        files_df = self.data_files() if files_df is None else files_df
        file_sizes = dict(files_df.select("file_path", "file_bytes").collect())
        total_bytes = sum(file_sizes.values())
        cores = self._spark.sparkContext.defaultParallelism
        split_bytes = self._range_bytes or min(
            SPLIT_BYTES, max(MIN_SPLIT_BYTES, total_bytes // (4 * cores))
        )
        read_settings = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": split_bytes // 256,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        }
        with session_settings(self._spark, read_settings):
            lines_df = keep(_annotate_lines(self._text(list(file_sizes))))
        max_splits = len(file_sizes) + total_bytes // split_bytes
        splits_df = keep(
            _resolve_split_boundaries(
                keep(_count_records_per_split(lines_df)), lines_df, max_splits
            )
        )
        num_tasks = max(
            1, min(cores, max_splits), math.ceil(total_bytes / BYTES_PER_TASK)
        )
        return CsvScan(
            files_df.select("file_path"),
            lines_df.drop("file_path", "file_bytes", "start"),
            splits_df,
            max_splits,
            num_tasks,
        )

    def _listing(self, recursive: bool) -> DataFrame:
        sizes = dict(self._folder.files(recursive=recursive))
        listing = {
            "file_path": pa.array(sizes.keys(), pa.string()),
            "file_bytes": pa.array(sizes.values(), pa.int64()),
        }
        return self._spark.createDataFrame(pa.table(listing))

    def _text(self, names: list[str]) -> DataFrame:
        """Read the files as LF-delimited text. Files with names Spark cannot read are loaded from renamed copies."""
        text_df = _read_text(
            self._spark,
            self._folder,
            [name for name in names if not _UNREADABLE_NAME_PATTERN.match(name)],
        )
        if copy_names := {
            name: _COPY_PREFIX + quote(name)
            for name in names
            if _UNREADABLE_NAME_PATTERN.match(name)
        }:
            copy_dir = Folder(self._spark, new_work_dir(self._spark, "renamed-files"))
            for name, copy_name in copy_names.items():
                self._folder.copy(name, copy_dir, copy_name)
            original_name = url_decode(substr("file_path", lit(len(_COPY_PREFIX) + 1)))
            text_df = text_df.union(
                _read_text(self._spark, copy_dir, copy_names.values()).withColumn(
                    "file_path", original_name
                )
            )
        return text_df


def _read_text(spark: SparkSession, folder: Folder, names: Iterable[str]) -> DataFrame:
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{folder.path}/{name}") for name in names
    ]
    return spark.read.text(paths, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_path",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS start",
        "value",
    )


def _annotate_lines(text_df: DataFrame) -> DataFrame:
    """Return each `line` with its terminator, quote state transitions and a `line_no` increasing within its split."""
    encoding_error = raise_error(concat("file_path", lit(" is not UTF-8 text.")))
    terminated_df = text_df.withColumn(
        "value",
        when(is_valid_utf8("value"), concat("value", lit("\n"))).otherwise(
            encoding_error
        ),
    )
    line = col("line")
    annotations = {
        "range_id": xxhash64("file_path", "start"),
        "line_no": monotonically_increasing_id(),
        "from_outside": ends_in_quotes(line, begins_in_quotes=False),
        "from_inside": ends_in_quotes(line, begins_in_quotes=True),
        "blank": is_blank(line),
        "line_bytes": octet_length(line),
    }
    return (
        terminated_df.withColumn("line", explode(split_lines(col("value"))))
        .drop("value")
        .withColumns(annotations)
    )


def _count_records_per_split(lines_df: DataFrame) -> DataFrame:
    """Count the records that start in each split, and those earlier in its file, using line metadata only.

    Lines up to `lead_end` are the split's prefix: the header, or the continuation of an earlier split's record.
    """

    def build_state_machine_sql(begins_in_quotes: bool) -> str:
        next_state = "if(state.open, mark.from_inside, mark.from_outside)"
        return f"""aggregate(marks,
            named_struct('open', {begins_in_quotes}, 'at', first.line_no - 1, 'passed', 0L, 'closed_at', bigint(NULL)),
            (state, mark) -> named_struct(
                'open', {next_state},
                'at', mark.line_no,
                'passed', state.passed + if(state.open, mark.line_no - state.at, bigint(mark.blank)),
                'closed_at', coalesce(state.closed_at, if({next_state}, NULL, mark.line_no))))"""

    marker_sql = "struct(line_no, from_outside, from_inside, {} AS blank)".format
    needs_marker = "blank OR from_outside OR NOT from_inside"
    splits_df = lines_df.groupBy("range_id", "file_path", "file_bytes", "start").agg(
        expr(
            f"sort_array(collect_list({marker_sql('blank')}) FILTER (WHERE {needs_marker})) AS marks"
        ),
        expr(f"min({marker_sql('true')}) AS first"),
        expr("max(line_no) AS last_line"),
        expr("sum(line_bytes) AS bytes"),
    )
    with_header = "if(start = 0, array_prepend(filter(marks, mark -> mark.line_no > first.line_no), first), marks)"
    end_marker = "struct(last_line AS line_no, false AS from_outside, true AS from_inside, false AS blank)"
    markers_df = splits_df.withColumn(
        "marks", expr(f"array_append({with_header}, {end_marker})")
    )
    speculative_df = markers_df.selectExpr(
        "* EXCEPT (marks)",
        f"{build_state_machine_sql(False)} AS outside",
        f"{build_state_machine_sql(True)} AS inside",
    )
    file_window = Window.partitionBy("file_path").orderBy("start")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved_df = _with_quote_state(
        speculative_df.selectExpr(
            "*", "outside.open from_outside", "inside.open from_inside"
        ),
        file_window,
    )
    counts_df = resolved_df.selectExpr(
        "*", "if(in_quotes, inside, outside) AS actual"
    ).selectExpr(
        "*",
        "last_line - first.line_no + 1 - actual.passed AS records",
        "if(start = 0 OR in_quotes, coalesce(actual.closed_at, last_line), first.line_no - 1) AS lead_end",
    )
    # The text source does not report a missing final newline and strips the 3-byte BOM, so compare sizes modulo 3.
    missing_final_newline = (
        pmod(F.sum("bytes").over(full_file_window) - col("file_bytes"), lit(3)) == 1
    )
    return counts_df.select(
        *("range_id", "file_path", "start", "records", "lead_end"),
        (F.sum("records").over(file_window) - col("records")).alias("records_before"),
        when(missing_final_newline, F.sum("records").over(full_file_window)).alias(
            "unended_record"
        ),
    )


def _resolve_split_boundaries(
    counts_df: DataFrame, lines_df: DataFrame, max_splits: int
) -> DataFrame:
    """Add `seq_before`, the file's `header`, and `tail`, the continuation of a split's last record in later splits.

    Among a file's splits with the same `records_before`, only the last can start new records, so only one is kept.
    """
    prefix_ends_df = counts_df.select(
        "range_id", "lead_end", "file_path", "records_before", "start"
    )
    prefixes_df = (
        lines_df.select("range_id", "line_no", "line")
        .join(prefix_ends_df, "range_id")
        .filter("line_no <= lead_end")
    )
    splits_df = counts_df.selectExpr(
        "file_path", "records_before", "struct(*) AS range"
    )
    combined_df = prefixes_df.unionByName(
        splits_df, allowMissingColumns=True
    ).repartition("file_path")
    # Prefixes with the same `records_before` form the rest of the preceding record, or the header if there is none.
    grouped_df = combined_df.groupBy("file_path", "records_before").agg(
        expr(
            "array_join(sort_array(collect_list(struct(start, line_no, line))).line, '') AS lead"
        ),
        expr("max_by(range, range.records) AS range"),
    )
    file_window = Window.partitionBy("file_path").orderBy("records_before")
    boundaries_df = grouped_df.select(
        "range.*", first("lead").over(file_window), lead("lead").over(file_window)
    )
    header = when(is_blank(col("header")), array()).otherwise(
        split_cells(col("header"))
    )
    resolved_df = boundaries_df.toDF(*counts_df.columns, "header", "tail").withColumns(
        {"header": header, "order": file_sort_key()}
    )
    numbered_df = with_running_totals(
        resolved_df, [], ["order", "start"], {"last_seq": col("records")}, max_splits
    )
    return numbered_df.selectExpr(
        *counts_df.columns, "header", "tail", "last_seq - records AS seq_before"
    )


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `in_quotes`, whether a line or split starts inside a quoted cell, from the quote state transitions.

    Each row either resets the quote state to a fixed value, preserves it or flips it.
    The state after any row is therefore the last reset value plus the number of flips since, modulo 2.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    flips_df = df.withColumn(
        "flips", expr("count_if(from_outside AND NOT from_inside)").over(preceding)
    )
    last_reset = last(
        expr("if(from_outside = from_inside, int(from_outside) - flips, NULL)"), True
    ).over(preceding)
    return flips_df.withColumn(
        "in_quotes", pmod(coalesce(last_reset, lit(0)) + col("flips"), lit(2)) == 1
    )
