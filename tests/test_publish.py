"""Tests for drop folder publishing and the target topics. The invalid cell values are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import NOON, messages, collect_sorted_rows, table, write_files
from tillstar.model import MESSAGE_SCHEMA
from tillstar.operators.messages import decode
from tillstar.plans.publish import (
    IncrementalPublisher,
    StrictPublishResult,
    publish_folder,
    publish_until_invalid,
)
from tillstar.sources.drop_folder import DropFolder
from tillstar.sources.kafka import (
    KafkaTopic,
    deduplicate_messages,
    from_partitioned_records,
    from_kafka_records,
    to_kafka_records,
)
from tillstar.sources.tables import SCHEMAS
from tillstar.sources.topic import FolderTopic
from tillstar.streaming.runner import make_append_writer, drain

FILES = {
    "mock_data (2).csv": "id,customer_age\n1,1\n2,2\n3,old\n4,4\n",
    "mock_data (10).csv": "id\n5\n",
}
RECORD_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary, headers array<struct<key string, value binary>>"


def published_ids(topic) -> list[tuple]:
    return collect_sorted_rows(decode(topic.read(), {"id": "bigint"}), "seq", "id")


def test_invalid_records_are_quarantined_without_sequence_gaps(spark, work, tmp_path):
    folder = DropFolder(spark, write_files(tmp_path, FILES), range_bytes=7)
    work.topic.publish(messages(spark, [b'{"id": 0}'], first_seq=10), "earlier")
    assert publish_folder(folder, work.topic, work.quarantine) == 4
    assert published_ids(work.topic) == [(10, 0), (11, 1), (12, 2), (13, 4), (14, 5)]
    assert collect_sorted_rows(
        work.quarantine.bad_records.read(),
        "file_path",
        "record_no",
        "record_text",
        "bad_cells",
    ) == [("mock_data (2).csv", 3, "3,old\n", [("customer_age", "old", "syntax")])]


def test_strict_publishing_stops_at_first_invalid_record(spark, work, tmp_path):
    result = publish_until_invalid(
        DropFolder(spark, write_files(tmp_path, FILES), range_bytes=7), work.topic
    )
    assert result == StrictPublishResult(2, "mock_data (2).csv", 3, "customer_age")
    assert published_ids(work.topic) == [(1, 1), (2, 2)]


def test_sequence_numbers_are_unique_across_publishers(spark, work, tmp_path):
    folder = DropFolder(spark, write_files(tmp_path, FILES))
    publish_until_invalid(folder, work.topic)
    IncrementalPublisher(spark, work.path("ledger"), work.topic, work.quarantine).run(
        folder
    )
    assert published_ids(work.topic) == [(1, 1), (2, 2), (3, 1), (4, 2), (5, 4), (6, 5)]
    assert FolderTopic(spark, work.path("topic")).numbers.reserve(1) == 6


@pytest.mark.parametrize("dies_after_sending", [False, True])
def test_interrupted_run_is_resumed_before_publishing_new_files(
    spark, work, tmp_path, dies_after_sending
):
    class FailingTopic(FolderTopic):
        def publish(self, df, name):
            if dies_after_sending:
                super().publish(df, name)
            raise ConnectionError

    def run_publisher(topic, files, folder="drop"):
        publisher = IncrementalPublisher(
            spark, work.path("ledger"), topic, work.quarantine
        )
        return publisher.run(DropFolder(spark, write_files(tmp_path / folder, files)))

    with pytest.raises(ConnectionError):
        run_publisher(FailingTopic(spark, work.path("topic")), FILES)
    with pytest.raises(FileNotFoundError, match="needed to finish run 1"):
        run_publisher(work.topic, {}, "emptied")
    run_publisher(work.topic, {"mock_data (1).csv": "id\n6\n"})
    assert run_publisher(work.topic, {}) == 0
    assert published_ids(work.topic) == [(1, 1), (2, 2), (3, 4), (4, 5), (5, 6)]
    assert work.quarantine.bad_records.read().count() == 1


def test_folder_topic_publish_is_idempotent_until_cleared(spark, work):
    sent_df = messages(spark, [b"a", None])
    assert [
        work.topic.publish(sent_df, "first"),
        work.topic.publish(sent_df, "first"),
    ] == [2, 0]
    work.topic.clear()
    assert work.topic.read().isEmpty()
    assert work.topic.publish(sent_df, "first") == 2
    assert collect_sorted_rows(
        FolderTopic(spark, work.path("topic")).read()
    ) == collect_sorted_rows(sent_df)


def test_kafka_records_store_seq_in_header(spark):
    sent_df = messages(spark, [b"a", None], first_seq=2**40)
    records_df = to_kafka_records(sent_df)
    assert records_df.columns == ["value", "headers"]
    received_df = from_kafka_records(
        records_df.selectExpr(
            "*", "3 AS partition", "0L AS offset", "now() AS timestamp"
        )
    )
    assert collect_sorted_rows(received_df, "seq", "payload") == collect_sorted_rows(
        sent_df, "seq", "payload"
    )


def test_seq_falls_back_to_kafka_offset_only_for_single_partition(spark):
    assert (
        from_kafka_records(table(spark, RECORD_SCHEMA, [(0, 7, NOON, b"a", None)]))
        .first()
        .seq
        == 7
    )
    with pytest.raises(SparkRuntimeException, match="several partitions"):
        from_kafka_records(
            table(spark, RECORD_SCHEMA, [(1, 7, NOON, b"a", [])])
        ).collect()


def test_order_is_deterministic_with_missing_invalid_or_duplicate_seq_headers(spark):
    def make_record(message_id, partition_no, offset_no, *seq_headers):
        return (
            message_id,
            partition_no,
            offset_no,
            NOON,
            b"",
            [("seq", value) for value in seq_headers],
        )

    records = [
        make_record(5, 0, -1),
        make_record(-4, 0, 3, b"7\n"),
        make_record(3, 0, 3, b"1" * 19),
        make_record(2, 1, 0, b"1", None),
    ]
    records += [
        make_record(1, 2, 9, b"9", b"002"),
        make_record(0, 10, 8, b"2"),
        make_record(7, 0, 0, b"10"),
    ]
    ordered_df = from_partitioned_records(
        table(spark, SCHEMAS["partitioned_messages"], records)
    ).orderBy("seq", "tiebreak")
    actual = ordered_df.select("seq", "partition_no", "offset_no").collect()
    assert actual == [
        (seq, *row[1:3]) for seq, row in zip([None] * 4 + [2, 2, 10], records)
    ]


def test_kafka_reader_options_set_earliest_offsets_headers_and_parallelism(spark):
    assert KafkaTopic(
        spark, "broker.example:9092", max_batch_messages=100
    ).reader_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "sales_topic",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "100",
    }


def test_redelivered_messages_are_deduplicated_across_batches(spark, work):
    received_table = work.table("received", MESSAGE_SCHEMA)
    for first_seq, payloads in enumerate(
        [[b"same", b"same", b"one"], [b"same", b"another"]], 1
    ):
        work.topic.publish(messages(spark, payloads, first_seq), str(first_seq))
        drain(
            deduplicate_messages(work.topic.stream(), "1 hour"),
            make_append_writer(received_table),
            work.path("progress"),
        )
    assert collect_sorted_rows(received_table.read(), "seq") == [(1,), (2,), (3,), (3,)]
