"""Buffer streaming writes and flush on a count or time threshold, whichever is reached first."""

from collections.abc import Callable
from functools import partial
from threading import RLock, Timer
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tillstar.functions.rules import accepts
from tillstar.model import FACT, STAR_TABLES, StarTable
from tillstar.operators.messages import get_valid_events
from tillstar.operators.star import build_fact_rows, refused_rows, stacked
from tillstar.plans.loading import (
    dead_letters,
    with_load_generation,
    materialize_parsed_messages,
    build_table_rows,
)
from tillstar.runtime import cached, run_concurrently, new_work_dir
from tillstar.sinks.loads import Load, StarTarget
from tillstar.sinks.parquet_star import ParquetStar
from tillstar.sinks.parquet_table import ParquetTable
from tillstar.sinks.quarantine import Quarantine
from tillstar.sources.tables import read_table
from tillstar.streaming.deliveries import Deliveries
from tillstar.streaming.runner import BatchWriter, TableStream
from tillstar.workspace import Workspace

FLUSH_ROWS = 100
FLUSH_SECONDS = 1.0


class FlushBuffer:
    """Buffers a table's rows until `flush_rows` events are pending or the oldest is `flush_seconds` old.

    Timed flushes run in the background, so micro-batches never sleep. Pending rows are persisted in a staging
    table to survive a crash: entering the context flushes rows left by a previous run, and exiting flushes the
    remainder. Each flush is identified by its last batch, which makes it idempotent. `get_last_batch` returns
    the last batch that a given writer committed to the target.
    """

    def __init__(
        self,
        staging_table: ParquetTable,
        write_batch: BatchWriter,
        get_last_batch: Callable[[str], int | None],
        flush_rows: int,
        flush_seconds: float,
    ):
        self._waiting = staging_table
        self._write = write_batch
        self._last_batch = get_last_batch
        self._limit = flush_rows
        self._seconds = flush_seconds
        self._lock = RLock()
        self._events = 0
        self._timer: Timer | None = None
        self._failure: Exception | None = None

    def __enter__(self) -> Self:
        self._failure = None
        self.flush()
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        with self._lock:
            self._stop_timer()
            if not exc_type:
                self.flush()

    def add(self, df: DataFrame, event_count: int, load: Load) -> None:
        """Buffer the rows derived from `event_count` events, or write directly if they alone reach the threshold."""
        with self._lock:
            self._raise_failure()
            committed_batch = self._last_batch(load.writer)
            if committed_batch is not None and committed_batch >= load.batch:
                return
            if event_count >= self._limit:
                self.flush()
                self._write(df, load)
                return
            self._waiting.append(df, load)
            self._events += event_count
            if self._events >= self._limit:
                self.flush()
            elif not self._timer:
                self._timer = Timer(self._seconds, self._flush_when_due)
                self._timer.daemon = True
                self._timer.start()

    def flush(self) -> None:
        with self._lock:
            self._raise_failure()
            self._stop_timer()
            if folders := self._waiting.folders():
                self._write(self._waiting.read(), self._waiting.last_load())
                self._waiting.commit(None, drop=folders)
            self._events = 0

    def _flush_when_due(self) -> None:
        with self._lock:
            try:
                self.flush()
            except Exception as exc:
                self._failure = exc

    def _stop_timer(self) -> None:
        if self._timer:
            self._timer.cancel()
            self._timer = None

    def _raise_failure(self) -> None:
        """Fail the stream if a timed flush failed, so no new batch is added to the rows that flush was writing."""
        if self._failure:
            raise self._failure


def build_buffered_star_stream(
    messages: DataFrame,
    target: StarTarget,
    quarantine: Quarantine,
    path: str,
    flush_rows: int = FLUSH_ROWS,
    flush_seconds: float = FLUSH_SECONDS,
) -> TableStream:
    """Build a streaming load in which each of the six tables flushes based on its own accepted event count.

    `path` is the checkpoint location, which may come from an unbuffered load. Pending rows are also staged there.
    """
    spark = messages.sparkSession
    staging_star = ParquetStar(spark, f"{path}/waiting")

    def make_buffer(table: StarTable) -> FlushBuffer:
        def write_batch(batch_df: DataFrame, load: Load) -> None:
            target.stage(table, batch_df, load)()

        return FlushBuffer(
            staging_star.table(table),
            write_batch,
            partial(target.last_batch, table),
            flush_rows,
            flush_seconds,
        )

    buffers = {table: make_buffer(table) for table in STAR_TABLES}

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        with materialize_parsed_messages(
            with_load_generation(batch_df, target, load)
        ) as parsed_df:
            events = get_valid_events(parsed_df)
            accepted_counts = events.agg(
                *(
                    count_if(accepts(table)) if table.keyed else F.count("*")
                    for table in STAR_TABLES
                )
            )
            buffer_tasks = [
                partial(
                    buffers[table].add, build_table_rows(events, table), count, load
                )
                for table, count in zip(STAR_TABLES, accepted_counts.first())
            ]
            write_dead_letters = partial(
                quarantine.dead_letters.append, dead_letters(parsed_df), load
            )
            write_rejected_rows = partial(
                quarantine.refused_rows.append, refused_rows(events), load
            )
            run_concurrently(
                spark, [write_dead_letters, write_rejected_rows, *buffer_tasks]
            )

    read_star = partial(stacked, target.read)
    return TableStream(
        messages,
        process_batch,
        path,
        read_star,
        buffers=tuple(buffers.values()),
        checkpoint=path,
    )


def build_buffered_fact_stream(
    events: DataFrame,
    path: str,
    flush_rows: int = FLUSH_ROWS,
    flush_seconds: float = FLUSH_SECONDS,
) -> TableStream:
    """Build a stream that writes one fact row per event, with its `seq` and the `flush_no` that committed it."""
    spark = events.sparkSession
    schema = f"seq bigint, {FACT.schema}"
    table = ParquetTable(spark, f"{path}/table", f"{schema}, flush_no bigint")

    def write_batch(facts: DataFrame, load: Load) -> None:
        table.append(facts.selectExpr("*", f"{load.batch + 1}L AS flush_no"), load)

    buffer = FlushBuffer(
        ParquetTable(spark, f"{path}/waiting", schema),
        write_batch,
        table.last_batch,
        flush_rows,
        flush_seconds,
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df) as facts:
            buffer.add(facts, facts.count(), load)

    return TableStream(
        build_fact_rows(events), process_batch, path, table.read, buffers=(buffer,)
    )


def stream_buffered_flush(
    spark: SparkSession,
    data_dir: str,
    flush_rows: int = FLUSH_ROWS,
    flush_seconds: float = FLUSH_SECONDS,
) -> DataFrame:
    """Run the buffered fact load over three deliveries of events, stop once drained, and return the fact table."""
    work_dir = new_work_dir(spark, "buffered-facts")
    events = read_table(spark, data_dir, "sale_events").select(
        "seq", *(column.field for column in FACT.columns)
    )
    deliveries = Deliveries(events, f"{work_dir}/topic", 3)
    return deliveries.run(
        build_buffered_fact_stream(
            deliveries.topic.stream(), work_dir, flush_rows, flush_seconds
        )
    )


def star_buffered_flush(
    spark: SparkSession,
    data_dir: str,
    flush_rows: int = FLUSH_ROWS,
    flush_seconds: float = FLUSH_SECONDS,
) -> DataFrame:
    """Run the buffered star schema load over three deliveries of messages, stop once drained, and return its rows."""
    workspace = Workspace(spark, "buffered-star")
    deliveries = Deliveries(
        read_table(spark, data_dir, "topic_messages"), workspace.path("topic"), 3
    )
    job = build_buffered_star_stream(
        deliveries.topic.stream(),
        workspace.star,
        workspace.quarantine,
        workspace.path("load"),
        flush_rows,
        flush_seconds,
    )
    return deliveries.run(job)
