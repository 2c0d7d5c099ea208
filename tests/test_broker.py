"""Tests for publishing to and consuming from a broker, using a file-backed fake of Kafka."""

import pickle
import time
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.helpers import assert_same_rows
from trendmood.operators.messages import encode_messages
from trendmood.operators.windows import sums_to_means, window_sums
from trendmood.sources import folders
from trendmood.sources.feed import (
    MessageSink,
    Subscription,
    project_envelope,
    read_score_stream,
)
from trendmood.streaming import windows
from trendmood.streaming.archive import read_archive, start_archive


@pytest.fixture
def servers(spark, tmp_path, monkeypatch) -> str:
    """Register a fake broker and return its address: a directory with one file per record, prefixed by topic."""

    class FakeProducer(DataSourceWriter):
        def __init__(self, options):
            self.folder = options["kafka.bootstrap.servers"]
            self.topic = options["topic"]

        def write(self, rows):
            for row in rows:
                record = pickle.dumps(
                    (row.key, row.value, [tuple(header) for header in row.headers])
                )
                Path(
                    self.folder, f"{self.topic}.{time.time_ns()}{uuid.uuid4().hex}"
                ).write_bytes(record)
            return WriterCommitMessage()

    class FakeConsumer(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.folder = options["kafka.bootstrap.servers"]
            self.topic = options["subscribe"]

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            records = list(self.readBetweenOffsets(start, {"offset": None}))
            return iter(records), {"offset": start["offset"] + len(records)}

        def readBetweenOffsets(self, start, end):
            files = list(enumerate(sorted(Path(self.folder).glob(f"{self.topic}.*"))))
            for offset, file in files[start["offset"] : end["offset"]]:
                yield *pickle.loads(file.read_bytes()), self.topic, 0, offset, datetime(
                    2024, 3, 1, tzinfo=UTC
                )

    class FakeBroker(DataSource):
        @classmethod
        def name(cls):
            return "folder_broker"

        def schema(self):
            producer_fields = "key binary, value binary, headers array<struct<key: string, value: binary>>"
            return f"{producer_fields}, topic string, partition int, offset bigint, timestamp timestamp"

        def writer(self, schema, overwrite):
            return FakeProducer(self.options)

        def simpleStreamReader(self, schema):
            return FakeConsumer(self.options)

    spark.dataSource.register(FakeBroker)
    monkeypatch.setattr("trendmood.sources.feed.CONNECTOR", FakeBroker.name())
    (tmp_path / "broker").mkdir()
    return str(tmp_path / "broker")


def process_all_and_stop(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_batch_with_receipts_is_not_resent_and_reaches_consumer(
    spark, servers, tmp_path
):
    scores = spark.range(4).selectExpr(
        "id", "'甲' AS title", "id / 4 AS score", "timestamp_seconds(0) AS record_ts"
    )
    sink = MessageSink(f"{tmp_path}/receipts", servers, "scores")
    for _ in range(2):
        sink.publish(encode_messages(scores), "sender", batch_id=0)
    assert_same_rows(sink.published(spark, "id bigint"), scores.select("id"))

    records = read_score_stream(spark, servers, Subscription("subscribe", "scores"))
    process_all_and_stop(
        start_archive(records, f"{tmp_path}/consumer", every_seconds=0)
    )
    archived = read_archive(spark, f"{tmp_path}/consumer")
    assert_same_rows(archived.select("title", "score"), scores.select("title", "score"))


def test_backfill_retried_after_send_is_counted_once_in_event_time_windows(
    spark, servers, tmp_path, monkeypatch
):
    scores = spark.range(4).selectExpr(
        "id",
        "'甲' AS title",
        "id / 4 AS score",
        "timestamp_micros(1000000001 + id * 100000000) AS record_ts",
    )
    sink = MessageSink(f"{tmp_path}/receipts", servers, "scores")
    subscription = Subscription("subscribe", "scores")

    def consume():
        records = read_score_stream(spark, servers, subscription)
        process_all_and_stop(
            windows.start_sliding_windows(records, f"{tmp_path}/all", every_seconds=0)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "append_batch", lambda *_: 1 / 0)
        sink.publish(encode_messages(scores), "backfill")
    consume()
    sink.publish(encode_messages(scores), "backfill")
    consume()
    expected = sums_to_means(window_sums(scores))
    assert len(list(Path(servers).iterdir())) == 8
    assert_same_rows(windows.read_sliding_windows(spark, f"{tmp_path}/all"), expected)

    records = read_score_stream(spark, servers, subscription, resend_hours=0)
    process_all_and_stop(
        windows.start_closed_windows(
            records, f"{tmp_path}/closed", every_seconds=0, drop_resends=True
        )
    )
    assert_same_rows(
        windows.read_closed_windows(spark, f"{tmp_path}/closed"),
        expected.filter("avg_score < 0.75"),
    )


def test_records_without_headers_fall_back_to_broker_timestamp(spark):
    producer_columns = "binary('') AS key, binary('') AS value, CAST(NULL AS array<struct<key: string, value: binary>>) AS headers"
    broker_columns = (
        "'t' AS topic, 0 AS partition, id AS offset, timestamp_micros(7) AS timestamp"
    )
    records = spark.sql(f"SELECT {producer_columns}, {broker_columns} FROM range(2)")
    assert_same_rows(
        project_envelope(records).selectExpr(
            "count(DISTINCT record_id)", "min(record_ts)"
        ),
        [(2, 7)],
    )
