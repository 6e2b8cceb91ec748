"""Consumer lag for each star schema table, measured from outside the job that loads it."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, lit, substring_index

from tillstar.files import Folder
from tillstar.model import STAR_TABLES
from tillstar.operators.joins import skew_join
from tillstar.sinks.loads import Load, StarTarget
from tillstar.sources.tables import read_table
from tillstar.sources.topic import FolderTopic
from tillstar.streaming.deliveries import Deliveries, catch_up
from tillstar.streaming.runner import running
from tillstar.streaming.star_stream import message_loader
from tillstar.workspace import Workspace

REPORT_SCHEMA = (
    "sample_no int, table_name string, committed_batch bigint, loaded_messages bigint, lag_messages bigint, "
    "first_waiting_seq bigint, lag_seconds double"
)


def compute_table_lags(
    topic: FolderTopic, target: StarTarget, checkpoint: str
) -> DataFrame:
    """Return each table's current `committed_batch` and its counts of processed and pending messages.

    The checkpoint records which files each batch read, and each table records its last committed batch, so
    stalled tables, stopped jobs and late messages all show up as lag. `lag_seconds` is the difference in send
    time between the oldest pending message and the topic's latest message.
    """
    messages = topic.read()
    spark = messages.sparkSession
    checkpoint_dir = Folder(spark, checkpoint)
    query_id = (
        json.loads(checkpoint_dir.read_text("metadata"))["id"]
        if checkpoint_dir.exists("metadata")
        else ""
    )
    committed_batches = {
        table.name: target.last_batch(table, query_id) for table in STAR_TABLES
    }
    source_log_paths = (
        [f"{checkpoint_dir.path}/sources/0"]
        if checkpoint_dir.exists("sources/0")
        else []
    )
    file_offsets = (
        spark.read.schema("path string, batchId bigint")
        .json(source_log_paths)
        .groupBy(_relative_file_path("path"))
        .min("batchId")
    )
    agg_exprs = (
        "count(*) AS messages",
        "min(seq) AS seq",
        "min(sent_at) AS oldest",
        "max(sent_at) AS newest",
    )
    file_stats = messages.groupBy(_relative_file_path("_metadata.file_path")).agg(
        *map(expr, agg_exprs)
    )

    def build_lag_expr(table_name: str, batch_id: int | None) -> str:
        is_pending = (
            f"coalesce(taken_at > {_get_source_offset(checkpoint_dir, batch_id)}, true)"
        )
        return f"""struct(
            '{table_name}' AS table_name,
            bigint({"NULL" if batch_id is None else batch_id}) AS committed_batch,
            coalesce(sum(messages) FILTER (WHERE NOT {is_pending}), 0) AS loaded_messages,
            coalesce(sum(messages) FILTER (WHERE {is_pending}), 0) AS lag_messages,
            min(seq) FILTER (WHERE {is_pending}) AS first_waiting_seq,
            coalesce(double(max(newest)) - double(min(oldest) FILTER (WHERE {is_pending})), 0) AS lag_seconds)"""

    lags_expr = f"array({', '.join(build_lag_expr(table_name, batch_id) for table_name, batch_id in committed_batches.items())}) AS lags"
    return (
        file_stats.join(file_offsets.toDF("file", "taken_at"), "file", "left")
        .selectExpr(lags_expr)
        .select(inline("lags"))
    )


def compute_partition_lags(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the committed `next_offset` and the pending message count per table and topic partition.

    The latest commit is used, even if a relaunch rewound the offset. With no commit, all messages are pending.
    `lag_seconds` is the time between the oldest pending message and the partition's latest message.
    """
    grouped_commits = commits.groupBy("partition_no", "table_name")
    latest_commits = grouped_commits.agg(
        expr(
            "max(struct(committed_at, batch_no, next_offset)).next_offset AS next_offset"
        )
    )
    pivot_exprs = [
        expr(f"max(if(table_name = '{table.name}', next_offset, NULL)) AS {table.name}")
        for table in STAR_TABLES
    ]
    offsets = latest_commits.groupBy("partition_no").agg(*pivot_exprs)
    records_with_offsets = skew_join(
        records.select("partition_no", "offset_no", "appended_at"),
        offsets,
        ["partition_no"],
        "left",
    )

    def build_lag_expr(table_name: str) -> str:
        is_pending = f"coalesce(offset_no >= {table_name}, true)"
        return f"""struct(
            '{table_name}' AS table_name, max({table_name}) AS next_offset, count_if({is_pending}) AS lag_messages,
            coalesce(unix_micros(max(appended_at)) - unix_micros(min(appended_at) FILTER (WHERE {is_pending})), 0) / 1e6
                AS lag_seconds)"""

    lags_expr = expr(
        f"array({', '.join(build_lag_expr(table.name) for table in STAR_TABLES)}) AS lags"
    )
    return (
        records_with_offsets.groupBy("partition_no")
        .agg(lags_expr)
        .select("partition_no", inline("lags"))
    )


def stream_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming load of the retained topic, sampling table lag after each delivery and once drained."""
    workspace = Workspace(spark, "freshness")
    num_deliveries = 2
    report = workspace.table("report", REPORT_SCHEMA)
    checkpoint = workspace.path("progress")
    deliveries = Deliveries(
        read_table(spark, data_dir, "topic_messages"),
        workspace.path("topic"),
        num_deliveries,
    )

    def record_lag_sample(sample_no: int) -> None:
        lags = compute_table_lags(deliveries.topic, workspace.star, checkpoint)
        report.append(
            lags.withColumn("sample_no", lit(sample_no)), Load("monitor", sample_no)
        )

    with running(
        deliveries.topic.stream(),
        message_loader(workspace.star, workspace.quarantine),
        checkpoint,
    ) as query:
        for sample_no in range(1, num_deliveries + 1):
            deliveries.deliver()
            record_lag_sample(sample_no)
            catch_up(query)
        record_lag_sample(num_deliveries + 1)
    return report.read()


def partition_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per table and topic partition from the loaders' commit log."""
    records = read_table(spark, data_dir, "partitioned_messages")
    return compute_partition_lags(records, read_table(spark, data_dir, "load_commits"))


def _relative_file_path(path_col: str) -> Column:
    return substring_index(path_col, "/", -2).alias("file")


def _get_source_offset(checkpoint_dir: Folder, batch_id: int | None) -> int:
    """Return the source log offset for a batch, falling back to the batch ID if its entry has been purged."""
    if batch_id is None or not checkpoint_dir.exists(f"offsets/{batch_id}"):
        return -1 if batch_id is None else batch_id
    return json.loads(checkpoint_dir.read_text(f"offsets/{batch_id}").splitlines()[-1])[
        "logOffset"
    ]
