"""Run streaming queries against idempotent sinks that detect replayed micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar.operators.latest import latest_per_key
from tillstar.runtime import force_evaluation, session_settings
from tillstar.sinks.loads import Load
from tillstar.sinks.parquet_table import ParquetTable

BatchWriter = Callable[[DataFrame, Load], None]

# Use RocksDB to keep state that grows with sales volume on executor disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def drain(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Resume from the checkpoint, process all available input, and stop. Raises if the query fails."""
    _build_stream_writer(stream, write_batch, checkpoint, output_mode).trigger(
        availableNow=True
    ).start().awaitTermination()


@contextmanager
def running(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    output_mode: str = "append",
    interval_seconds: float = 0,
) -> Iterator[StreamingQuery]:
    """Run the streaming query until the context exits."""
    trigger = f"{round(interval_seconds * 1000)} milliseconds"
    query = (
        _build_stream_writer(stream, write_batch, checkpoint, output_mode)
        .trigger(processingTime=trigger)
        .start()
    )
    try:
        yield query
    finally:
        query.stop()


def make_append_writer(
    table: ParquetTable, transform: Callable[[DataFrame, Load], DataFrame] | None = None
) -> BatchWriter:
    """Return a writer that appends each micro-batch to the table exactly once, applying `transform` if given."""

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        if table.holds(load):
            # Evaluate the replayed batch anyway: stateful operators only commit state when it is computed.
            force_evaluation(batch_df)
        else:
            table.append(transform(batch_df, load) if transform else batch_df, load)

    return write_batch


@dataclass(frozen=True)
class TableStream:
    """A streaming job that maintains a table and resumes from a checkpoint under `path`.

    `buffers` are entered before each run and exited after it. `settings` apply only to this job's query.
    `checkpoint` overrides the default checkpoint location.
    """

    stream: DataFrame
    write: BatchWriter
    path: str
    read: Callable[[], DataFrame]
    mode: str = "append"
    buffers: tuple[AbstractContextManager, ...] = ()
    settings: dict[str, str] = field(default_factory=dict)
    checkpoint: str | None = None

    def drain(self) -> DataFrame:
        """Process all available input and return the table."""
        with self._buffering(), session_settings(
            self.stream.sparkSession, self.settings
        ):
            drain(self.stream, self.write, self._progress, self.mode)
        return self.read()

    @contextmanager
    def running(self, interval_seconds: float = 0) -> Iterator[StreamingQuery]:
        """Keep the table up to date until the context exits."""
        with self._buffering() as stack:
            with session_settings(self.stream.sparkSession, self.settings):
                query_context = running(
                    self.stream, self.write, self._progress, self.mode, interval_seconds
                )
                query = stack.enter_context(query_context)
            yield query

    @property
    def _progress(self) -> str:
        return self.checkpoint or f"{self.path}/progress"

    @contextmanager
    def _buffering(self) -> Iterator[ExitStack]:
        with ExitStack() as stack:
            for buffer in self.buffers:
                stack.enter_context(buffer)
            yield stack


def build_upsert_stream(
    aggregated_df: DataFrame, keys: list[str], path: str
) -> TableStream:
    """Build a job that upserts a streaming aggregate into a table by `keys`."""
    deduplicate = partial(latest_per_key, keys=keys, order="batch_no")
    table = ParquetTable(
        aggregated_df.sparkSession,
        f"{path}/table",
        f"{aggregated_df.schema.toDDL()}, batch_no bigint",
        deduplicate,
    )
    write_batch = make_append_writer(
        table,
        lambda updates_df, load: updates_df.selectExpr(
            "*", f"{load.batch}L AS batch_no"
        ),
    )
    return TableStream(
        aggregated_df,
        write_batch,
        path,
        lambda: table.read().drop("batch_no"),
        "update",
    )


def _build_stream_writer(
    stream: DataFrame, write_batch: BatchWriter, checkpoint: str, output_mode: str
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts but changes with a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "The streaming query's id is not visible; PySpark's pinned thread mode must be on."
            )
        write_batch(batch_df, Load(query_id, batch_id))

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
