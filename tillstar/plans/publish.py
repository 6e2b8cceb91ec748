"""Publish sales records to a topic as JSON messages.

Each record is parsed once into a payload or its validation errors. Published and quarantined records are both read
from that table. All publishers reserve sequence numbers from the topic, so no number is assigned twice.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, struct, when

from tillstar.model import EVENT_FIELDS
from tillstar.operators.cells import cast_fields
from tillstar.operators.messages import decode, encode, json_payload
from tillstar.operators.ordered import with_running_totals
from tillstar.plans.ingest import restore_drop_folder
from tillstar.runtime import repartition_if_small
from tillstar.scratch import ScratchSpace
from tillstar.sinks.loads import Load
from tillstar.sinks.parquet_table import ParquetTable
from tillstar.sinks.quarantine import BAD_RECORD_COLUMNS, Quarantine
from tillstar.sources.archive import extract_archive
from tillstar.sources.drop_folder import LINEAGE_COLUMNS, CsvScan, DropFolder
from tillstar.sources.tables import read_table
from tillstar.sources.topic import Topic
from tillstar.workspace import Workspace

LEDGER_SCHEMA = "file_path string, run_no int, sent bigint, set_aside bigint, first_message_no bigint, last_message_no bigint"


@dataclass(frozen=True)
class StrictPublishResult:
    """The number of messages a strict run sent and the location of the invalid cell that stopped it, if any."""

    sent: int
    stop_file: str | None = None
    stop_record: int | None = None
    stop_field: str | None = None


class _ParsedRecords:
    """Parsed CSV records. Valid records have a `payload`; those with an invalid number have raw text and `bad_cells`."""

    def __init__(self, scan: CsvScan, scratch: ScratchSpace):
        is_valid = size("bad_cells") == 0
        typed_df = cast_fields(scan.records([*EVENT_FIELDS, "record_text"]))
        content_cols = {
            "payload": when(is_valid, json_payload()),
            "record_text": when(~is_valid, col("record_text")),
        }
        records_df = typed_df.withColumns(content_cols).select(
            *LINEAGE_COLUMNS, "bad_cells", *content_cols
        )
        running_valid_count = F.count("payload").over(
            Window.partitionBy("range_id").orderBy("record_no")
        )
        self._scan, self._scratch = scan, scratch
        self._records = scratch.table(
            records_df.withColumn("good_no", running_valid_count)
        )
        self.bad_records = self._records.filter("record_text IS NOT NULL")

    @cached_property
    def _ranges(self) -> DataFrame:
        """Valid (`sent`) and quarantined (`set_aside`) record counts per range, with a running total of `sent`."""
        agg_exprs = (
            "min(seq) AS first_seq",
            "max(good_no) AS sent",
            "count(*) - max(good_no) AS set_aside",
        )
        counts_df = self._records.groupBy("range_id", "file_path").agg(
            *map(expr, agg_exprs)
        )
        totals_df = with_running_totals(
            counts_df,
            [],
            ["first_seq"],
            {"last_no": col("sent")},
            self._scan.range_bound,
        )
        return self._scratch.table(totals_df)

    def message_count(self) -> int:
        any_range = self._ranges.first()
        return any_range.last_no_total if any_range else 0

    def messages(self, seq_offset: int) -> DataFrame:
        """Return the valid records as messages, numbered consecutively in source order from `seq_offset` + 1."""
        valid_df = self._records.filter("payload IS NOT NULL")
        joined_df = valid_df.join(
            self._ranges.selectExpr("range_id", "last_no - sent AS before"), "range_id"
        )
        return joined_df.selectExpr(
            f"{seq_offset}L + before + good_no AS seq",
            "current_timestamp() AS sent_at",
            "payload",
        )

    def ledger_rows(self, run_no: int, seq_offset: int) -> DataFrame:
        by_file = self._scan.names.join(self._ranges, "file_path", "left").groupBy(
            "file_path"
        )
        return by_file.agg(
            lit(run_no).alias("run_no"),
            expr("coalesce(sum(sent), 0) AS sent"),
            expr("coalesce(sum(set_aside), 0) AS set_aside"),
            expr(
                f"{seq_offset}L + min(last_no - sent + 1) FILTER (WHERE sent > 0) AS first_message_no"
            ),
            expr(
                f"{seq_offset}L + max(last_no) FILTER (WHERE sent > 0) AS last_message_no"
            ),
        )


@contextmanager
def _parse_files(
    folder: DropFolder, files_df: DataFrame | None = None
) -> Iterator[_ParsedRecords]:
    with ScratchSpace(folder.files.sparkSession) as scratch:
        yield _ParsedRecords(folder.scan(files_df, scratch.table), scratch)


def publish_folder(folder: DropFolder, topic: Topic, quarantine: Quarantine) -> int:
    """Append the folder's records to the topic in order and return the number of messages sent.

    Records with an invalid numeric value are quarantined instead.
    """
    load = Load.new()
    with _parse_files(folder) as parsed:
        quarantine.bad_records.append(
            parsed.bad_records.select(*BAD_RECORD_COLUMNS), load
        )
        return topic.publish(
            parsed.messages(topic.numbers.reserve(parsed.message_count())), load.writer
        )


def publish_until_invalid(folder: DropFolder, topic: Topic) -> StrictPublishResult:
    """Publish records in order, stopping before the first one with an invalid numeric value."""
    with _parse_files(folder) as parsed:
        first_failure_expr = F.min(
            struct("seq", "file_path", "record_no", col("bad_cells")[0]["field_name"])
        )
        failure = parsed.bad_records.agg(first_failure_expr).first()[0]
        count = failure.seq - 1 if failure else parsed.message_count()
        seq_offset = topic.numbers.reserve(count)
        sent_count = topic.publish(
            parsed.messages(seq_offset).filter(col("seq") <= seq_offset + count),
            Load.new().writer,
        )
    return (
        StrictPublishResult(sent_count, *failure[1:])
        if failure
        else StrictPublishResult(sent_count)
    )


class IncrementalPublisher:
    """Publishes files that arrived since the last run, continuing the message sequence.

    Each run records its files in the ledger before publishing them. If it crashes between those steps,
    the next run completes it first, using the same files and sequence numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        ledger_path: str,
        topic: Topic,
        quarantine: Quarantine,
    ):
        self.ledger = ParquetTable(spark, ledger_path, LEDGER_SCHEMA)
        self._topic = topic
        self._quarantine = quarantine

    def run(self, folder: DropFolder) -> int:
        """Publish the folder's new data files and return the number of messages sent."""
        last_run_no = self.ledger.last_batch("planned") or 0
        ledger_df = self.ledger.read()
        sent_count = 0
        if last_run_no and not self.ledger.holds(Load("sent", last_run_no)):
            pending_df = ledger_df.filter(col("run_no") == last_run_no).join(
                folder.files, "file_path", "left"
            )
            if missing_file := pending_df.filter("file_bytes IS NULL").first():
                raise FileNotFoundError(
                    f"{missing_file.file_path} is needed to finish run {last_run_no}. Put it back."
                )
            sent_count = self._publish(folder, pending_df, last_run_no)
        return sent_count + self._publish(
            folder,
            folder.data_files().join(ledger_df, "file_path", "left_anti"),
            last_run_no + 1,
        )

    def _publish(self, folder: DropFolder, files_df: DataFrame, run_no: int) -> int:
        planned_load = Load("planned", run_no)
        sent_count = 0
        if files_df.isEmpty():
            self.ledger.commit(planned_load)
        else:
            with _parse_files(folder, files_df) as parsed:
                if self.ledger.holds(planned_load):
                    run_entries_df = self.ledger.read().filter(col("run_no") == run_no)
                    seq_offset = (
                        run_entries_df.agg(F.min("first_message_no") - 1).first()[0]
                        or 0
                    )
                else:
                    seq_offset = self._topic.numbers.reserve(parsed.message_count())
                    self.ledger.append(
                        parsed.ledger_rows(run_no, seq_offset), planned_load
                    )
                batch_name = f"run-{run_no}-after-{seq_offset}"
                self._quarantine.bad_records.append(
                    parsed.bad_records.select(*BAD_RECORD_COLUMNS), planned_load
                )
                sent_count = self._topic.publish(
                    parsed.messages(seq_offset), batch_name
                )
        self.ledger.commit(Load("sent", run_no))
        return sent_count


def csv_to_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the drop folder and return the topic's decoded messages with their sequence numbers."""
    workspace = Workspace(spark, "publish")
    publish_folder(
        restore_drop_folder(spark, data_dir), workspace.topic, workspace.quarantine
    )
    return (
        decode(workspace.topic.read())
        .drop("sent_at")
        .withColumnRenamed("seq", "message_no")
    )


def csv_publish_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the drop folder up to its first invalid number and report the message count and failure location."""
    topic = Workspace(spark, "strict-publish").topic
    result = publish_until_invalid(restore_drop_folder(spark, data_dir), topic)
    return topic.read().agg(
        F.count("*").alias("sent"),
        lit(result.stop_file).cast("string").alias("stop_file"),
        lit(result.stop_record).cast("bigint").alias("stop_record"),
        lit(result.stop_field).cast("string").alias("stop_field"),
    )


def csv_incremental_publish(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Publish the files modified before `first_run_at`, then the remaining files in a second run.

    A third run finds no new files. Returns the ledger, with one row per data file.
    """
    workspace = Workspace(spark, "incremental-publish")
    archive_df = read_table(spark, data_dir, "csv_files")
    publisher = IncrementalPublisher(
        spark, workspace.path("ledger"), workspace.topic, workspace.quarantine
    )
    is_before_first_run = col("modified_at") < first_run_at
    for batch_df in (
        archive_df.filter(is_before_first_run),
        archive_df.filter(~is_before_first_run),
    ):
        publisher.run(
            DropFolder(spark, extract_archive(batch_df, workspace.path("files")))
        )
    publisher.run(DropFolder(spark, workspace.path("files")))
    return publisher.ledger.read()


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed events and return each message's `seq` and JSON payload as read from the topic."""
    topic = _publish_events(spark, data_dir)
    return topic.read().select("seq", col("payload").cast("string"))


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed events and report the topic's message count and `seq` range."""
    topic = _publish_events(spark, data_dir)
    return topic.read().selectExpr(
        "count(*) AS sent", "min(seq) AS first_seq", "max(seq) AS last_seq"
    )


def _publish_events(spark: SparkSession, data_dir: str) -> Topic:
    topic = Workspace(spark, "event-publish").topic
    topic.publish(
        encode(repartition_if_small(read_table(spark, data_dir, "sale_events"))),
        "events",
    )
    return topic
