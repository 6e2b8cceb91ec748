"""The topic interface and a file-based implementation for deployments without a broker."""

import logging
import uuid
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillstar.files import Folder
from tillstar.model import MESSAGE_SCHEMA
from tillstar.sources.numbers import SequenceAllocator

log = logging.getLogger(__name__)

# Approximate input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 << 20
_EDITION_DIR_TEMPLATE = "edition-{}"


class Topic(Protocol):
    """A retained log of messages, each with `seq`, `sent_at` and `payload`."""

    numbers: SequenceAllocator

    def publish(self, messages_df: DataFrame, name: str) -> int:
        """Publish the messages as a batch identified by `name`, and return the number sent."""

    def clear(self) -> None:
        """Ensure that the topic is empty."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self) -> DataFrame:
        """Stream the messages, starting from the earliest."""


def get_max_seq(topic: Topic) -> int:
    """Scan the topic and return its highest sequence number, or 0 if it is empty."""
    return topic.read().agg(F.max("seq")).first()[0] or 0


def read_parquet_stream(
    spark: SparkSession, pattern: str, schema: str | StructType
) -> DataFrame:
    """Stream the Parquet files that match the glob pattern, in micro-batches sized to the cluster."""
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
        .parquet(pattern)
    )


class FolderTopic:
    """A topic stored as Parquet files, with one subdirectory per published batch.

    Each batch is written to a staging directory and then renamed, so readers never see a partial batch. Like a
    streaming checkpoint, this requires a file system with atomic renames.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType = MESSAGE_SCHEMA
    ):
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, path)
        self._open(self._folder.last_number(_EDITION_DIR_TEMPLATE) or 1)

    def clear(self) -> None:
        """Switch to a new, empty edition directory. Files in earlier editions are retained but no longer read."""
        self._open(self._folder.last_number(_EDITION_DIR_TEMPLATE) + 1)

    def publish(self, messages_df: DataFrame, name: str) -> int:
        """Publish the messages idempotently, skipping the write if a batch with this name was already published."""
        if self._folder.exists(self._publication(name)):
            return 0
        staging_path = _new_staging_path()
        metrics = Observation()
        observed_df = messages_df.observe(
            metrics, count("*").alias("messages"), F.max("seq").alias("last_seq")
        )
        observed_df.write.parquet(f"{self._folder.path}/{staging_path}")
        self.numbers.pass_over(metrics.get["last_seq"] or 0)
        self._folder.rename(staging_path, self._publication(name))
        log.info("Sent %d messages to %s", metrics.get["messages"], self._folder.path)
        return metrics.get["messages"]

    def hold(self, messages_df: DataFrame, delivery_no: Column) -> str:
        """Stage the messages in one pass, partitioned by delivery number, and return the path for `release`."""
        staging_path = _new_staging_path()
        messages_df.withColumn("delivery", delivery_no).write.partitionBy(
            "delivery"
        ).parquet(f"{self._folder.path}/{staging_path}")
        return staging_path

    def release(self, staging_path: str, delivery_no: int) -> None:
        """Publish one staged delivery partition. This is a no-op if the delivery has no messages."""
        if self._folder.exists(f"{staging_path}/delivery={delivery_no}"):
            self._folder.rename(
                f"{staging_path}/delivery={delivery_no}",
                self._publication(uuid.uuid4().hex),
            )

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder.path}/{self._edition}/*"
        )

    def stream(self) -> DataFrame:
        return read_parquet_stream(
            self._spark, f"{self._folder.path}/{self._edition}/*", self._schema
        )

    def _open(self, edition: int) -> None:
        self._edition = _EDITION_DIR_TEMPLATE.format(edition)
        # Create an empty subdirectory so the read glob matches before anything is published.
        self._folder.create(f"{self._edition}/start")
        self.numbers = SequenceAllocator(
            self._spark,
            f"{self._folder.path}/numbers/{self._edition}",
            self._highest_sent,
        )

    def _highest_sent(self) -> int:
        return get_max_seq(self) if len(self._folder.names(self._edition)) > 1 else 0

    def _publication(self, name: str) -> str:
        return f"{self._edition}/publication-{name}"


def _new_staging_path() -> str:
    return f"drafts/{uuid.uuid4().hex}"
