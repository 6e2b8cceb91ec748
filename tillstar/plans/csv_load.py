"""CSV loads from the drop folder into the star schema: via the topic, by backfill, or with per-file validation."""

import logging
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, size

from tillstar.files import Folder
from tillstar.functions.rules import refusal
from tillstar.model import DIMENSIONS, EVENT_FIELDS, FACT
from tillstar.operators.cells import cast_fields
from tillstar.operators.star import build_load_report, stacked
from tillstar.plans.ingest import restore_drop_folder
from tillstar.plans.loading import UNUSED_FIELDS, with_backfill_generation, load_events
from tillstar.plans.publish import IncrementalPublisher
from tillstar.runtime import cached, written
from tillstar.sinks.loads import Load, StarTarget
from tillstar.sinks.quarantine import BAD_RECORD_COLUMNS, Quarantine
from tillstar.sources.archive import extract_archive
from tillstar.sources.drop_folder import CsvScan, DropFolder
from tillstar.sources.tables import read_table
from tillstar.sources.topic import Topic
from tillstar.streaming.runner import drain
from tillstar.streaming.star_stream import message_loader
from tillstar.workspace import Workspace

log = logging.getLogger(__name__)

BACKFILL_SEQ_START = -(2**62)
_LAUNCH_PATH_TEMPLATE = "progress/launch-{}"


class LoadState:
    """A deployment's state directory, holding its quarantine, published-file ledger and streaming checkpoints."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def publisher(self, topic: Topic) -> IncrementalPublisher:
        return IncrementalPublisher(
            self._spark, f"{self._folder.path}/ledger", topic, self.quarantine
        )

    def progress(self, anew: bool = False) -> str:
        """Return the streaming load's current checkpoint directory, or a new one if `anew` is set."""
        checkpoint_dir = _LAUNCH_PATH_TEMPLATE.format(
            max(1, self._folder.last_number(_LAUNCH_PATH_TEMPLATE) + anew)
        )
        self._folder.create(checkpoint_dir)
        return f"{self._folder.path}/{checkpoint_dir}"


def run_full_load(
    folder: DropFolder,
    topic: Topic,
    target: StarTarget,
    state: LoadState,
    keep_star: bool = False,
) -> DataFrame:
    """Recreate the topic, publish the folder, stream the topic into the star schema, and return the load report.

    The target is reset first, unless `keep_star` is set, in which case this run upserts dimensions and appends facts.
    """
    publisher = state.publisher(topic)
    quarantine = state.quarantine
    topic.clear()
    publisher.ledger.clear()
    if keep_star:
        quarantine.bad_records.forget_loads()
        target.create()
    else:
        quarantine.clear()
        target.reset()
    publisher.run(folder)
    drain(topic.stream(), message_loader(target, quarantine), state.progress(anew=True))
    return build_load_report(target.count)


def backfill(
    scan: CsvScan, target: StarTarget, quarantine: Quarantine, load: Load
) -> None:
    """Load records directly into the star schema, parsing them once. Deduplication matches a load via the topic.

    Backfilled records are historical: they are ordered after earlier backfills but before all topic messages.
    """
    with _materialize_backfill_records(scan, target) as records_df:
        quarantine.bad_records.append(
            records_df.filter("size(bad_cells) > 0").select(*BAD_RECORD_COLUMNS), load
        )
        load_events(records_df.filter("size(bad_cells) = 0"), target, quarantine, load)


def load_valid_files(
    scan: CsvScan,
    target: StarTarget,
    quarantine: Quarantine,
    load: Load,
    report_path: str,
) -> DataFrame:
    """Load only fully valid files, writing the validation results and rejected-file list under `report_path`.

    Returns each file's record counts (total, with an invalid number, rejected by a dimension) and whether it loaded.
    """
    has_bad_cells = size("bad_cells") > 0
    is_rejected = coalesce(*map(refusal, DIMENSIONS)).isNotNull()
    error_counts = count_if(has_bad_cells).alias("bad_number_records"), count_if(
        ~has_bad_cells & is_rejected
    ).alias("refused_records")
    with _materialize_backfill_records(scan, target) as records_df:
        counts_df = (
            scan.files()
            .drop("header")
            .join(
                records_df.groupBy("file_path").agg(*error_counts), "file_path", "left"
            )
        )
        validation_df = counts_df.fillna(0).withColumn(
            "loaded", expr("bad_number_records + refused_records = 0")
        )
        report_df = written(validation_df, f"{report_path}/checked")
        report_df.filter("NOT loaded").write.parquet(f"{report_path}/rejected")
        load_events(
            records_df.join(report_df.filter("loaded"), "file_path", "left_semi"),
            target,
            quarantine,
            load,
        )
    return report_df


def csv_to_star_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load from the drop folder through the topic to the star schema, and return the six row counts."""
    workspace = Workspace(spark, "csv-to-star")
    return run_full_load(
        restore_drop_folder(spark, data_dir),
        workspace.topic,
        workspace.star,
        LoadState(spark, workspace.path("state")),
    )


def csv_to_star_second_run(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Run the full load on files modified before `first_run_at`, then on the rest, and return all star schema rows.

    Only the star schema tables persist between the runs.
    """
    workspace = Workspace(spark, "second-run")
    archive_df = read_table(spark, data_dir, "csv_files")
    in_first_run = col("modified_at") < first_run_at
    for run_number, files_df in enumerate(
        (archive_df.filter(in_first_run), archive_df.filter(~in_first_run)), 1
    ):
        folder = DropFolder(
            spark, extract_archive(files_df, workspace.path(f"files-{run_number}"))
        )
        report_df = run_full_load(
            folder,
            workspace.topic,
            workspace.star,
            LoadState(spark, workspace.path(f"state-{run_number}")),
            keep_star=True,
        )
        log.info("Rows after run %d: %s", run_number, dict(report_df.collect()))
    return stacked(workspace.star.read)


def csv_to_star_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema directly from the drop folder in one batch, and return all its rows."""
    workspace = Workspace(spark, "backfill")
    backfill(
        restore_drop_folder(spark, data_dir).scan(),
        workspace.star,
        workspace.quarantine,
        Load.new(),
    )
    return stacked(workspace.star.read)


def csv_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file in the drop folder on an all-or-nothing basis, and return the per-file validation results."""
    workspace = Workspace(spark, "file-gate")
    scan = restore_drop_folder(spark, data_dir).scan()
    return load_valid_files(
        scan, workspace.star, workspace.quarantine, Load.new(), workspace.path("report")
    )


def _materialize_backfill_records(
    scan: CsvScan, target: StarTarget
) -> AbstractContextManager[DataFrame]:
    """Cache the typed records for reuse across writes, with sequence numbers continuing from earlier backfills."""
    last_seq = (
        target.read(FACT, with_seq=True).filter("seq < 0").agg(F.max("seq")).first()[0]
    )
    records_df = scan.numbered_after(last_seq or BACKFILL_SEQ_START).records(
        [*EVENT_FIELDS, "record_text"]
    )
    typed_df = with_backfill_generation(cast_fields(records_df).drop(*UNUSED_FIELDS))
    return cached(
        typed_df.withColumn(
            "record_text", expr("if(size(bad_cells) > 0, record_text, NULL)")
        )
    )
