"""Kafka topic source and sink. Requires the `spark-sql-kafka-0-10` package on the session."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    get,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from tillstar.sources.numbers import SequenceAllocator
from tillstar.sources.topic import get_max_seq

log = logging.getLogger(__name__)

SEQ_HEADER = "seq"
BATCH_MESSAGES_PER_CORE = 500_000
# Producer settings: 64 KiB batches, up to 50 ms of linger, acknowledged by all in-sync replicas.
PRODUCER_OPTIONS = {
    "kafka.batch.size": "65536",
    "kafka.linger.ms": "50",
    "kafka.acks": "all",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A topic of keyless JSON messages on any number of partitions, with the arrival sequence number in a header.

    The header is needed because no single partition key can preserve ordering for all five dimension keys.
    A retried publish task resends its messages; set `redelivery_window`, for example
    "1 hour", to deduplicate the stream within that interval.

    Publishing requires `numbers_path`, a directory shared by all of the topic's publishers. With `lenient`,
    messages from external producers are ordered by `from_partitioned_records` instead of failing the read.
    """

    spark: SparkSession
    servers: str
    topic: str = "sales_topic"
    group: str | None = None
    max_batch_messages: int | None = None
    redelivery_window: str | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)
    numbers_path: str | None = None
    lenient: bool = False

    @property
    def numbers(self) -> SequenceAllocator:
        if not self.numbers_path:
            raise ValueError(f"Publishing to {self.topic} needs a numbers_path.")
        return SequenceAllocator(
            self.spark, self.numbers_path, lambda: get_max_seq(self)
        )

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def reader_options(self) -> dict[str, str]:
        cores = self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Split offset ranges across all cores so that even a single-partition topic is decoded in parallel.
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(
                self.max_batch_messages or cores * BATCH_MESSAGES_PER_CORE
            ),
            **({"kafka.group.id": self.group} if self.group else {}),
            **self.options,
        }

    def publish(self, messages_df: DataFrame, name: str) -> int:
        """Publish the messages and return their count. Not idempotent: `name` only labels the count metric."""
        metrics = Observation(f"publication-{name}")
        observed_df = messages_df.observe(metrics, count("*").alias("messages"))
        to_kafka_records(observed_df).write.format("kafka").options(
            **self.writer_options()
        ).save()
        log.info("Sent %d messages to %s", metrics.get["messages"], self.topic)
        return metrics.get["messages"]

    def clear(self) -> None:
        """Raise if the topic is not empty, since Spark cannot delete messages from a broker."""
        if not self.read().isEmpty():
            raise RuntimeError(
                f"The topic {self.topic} holds messages. Recreate it, or name a new one."
            )

    def read(self) -> DataFrame:
        return self._messages(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self) -> DataFrame:
        messages_df = self._messages(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )
        return (
            deduplicate_messages(messages_df, self.redelivery_window)
            if self.redelivery_window
            else messages_df
        )

    def _messages(self, records_df: DataFrame) -> DataFrame:
        if not self.lenient:
            return from_kafka_records(records_df)
        position_exprs = (
            "0L AS message_id",
            "bigint(partition) AS partition_no",
            "offset AS offset_no",
        )
        return from_partitioned_records(
            records_df.selectExpr(
                *position_exprs,
                "timestamp AS appended_at",
                "value AS payload",
                "headers",
            )
        )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    header = struct(
        lit(SEQ_HEADER).alias("key"),
        col("seq").cast("string").cast("binary").alias("value"),
    )
    return messages_df.select(
        col("payload").alias("value"), array(header).alias("headers")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages.

    External producers send no `seq` header, so the offset is used instead. Offsets give a total order only
    within one partition, so a missing header outside partition 0 fails the read to avoid an arbitrary ordering.
    """
    header = get(F.filter("headers", lambda entry: entry["key"] == SEQ_HEADER), 0)[
        "value"
    ]
    seq = (
        when(header.isNotNull(), header.cast("string").cast("bigint"))
        .when(col("partition") == 0, col("offset"))
        .otherwise(
            raise_error(
                f"A topic with several partitions needs the `{SEQ_HEADER}` header on every message."
            )
        )
    )
    return records_df.select(
        seq.alias("seq"),
        col("timestamp").alias("sent_at"),
        col("value").alias("payload"),
    )


def from_partitioned_records(records_df: DataFrame) -> DataFrame:
    """The records of a topic with several partitions and careless producers, as messages in one total order.

    `seq` is the last header of that name if it is 1 to 18 digits, else null, which sorts first. Equal ones are
    ordered by `appended_at`, `partition_no`, `offset_no` and `message_id`, which `tiebreak` spells so that it sorts.
    """
    header = f"string(try_element_at(filter(headers, entry -> entry.key = '{SEQ_HEADER}'), -1).value)"
    sort_keys = "unix_micros(appended_at)", "partition_no", "offset_no", "message_id"
    hex_keys = ", ".join(
        f"lpad(hex({key} ^ shiftleft(1L, 63)), 16, '0')" for key in sort_keys
    )
    seq = rf"if({header} RLIKE r'^[0-9]{{1,18}}\z', try_cast({header} AS bigint), NULL) AS seq"
    return records_df.selectExpr(
        seq,
        "appended_at AS sent_at",
        "payload",
        f"concat({hex_keys}) AS tiebreak",
        "partition_no",
        "offset_no",
    )


def deduplicate_messages(df: DataFrame, window: str) -> DataFrame:
    """Deduplicate by `seq` and payload within `window`. The watermark uses processing time, so no row is late."""
    hashed_df = df.withColumns(
        {"_read_at": current_timestamp(), "_digest": unhex(sha2("payload", 256))}
    )
    deduplicated_df = hashed_df.withWatermark(
        "_read_at", window
    ).dropDuplicatesWithinWatermark(["seq", "_digest"])
    return deduplicated_df.drop("_read_at", "_digest")
