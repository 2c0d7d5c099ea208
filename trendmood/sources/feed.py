"""Read and publish the score feed using Kafka, or a folder of Parquet files when there is no broker.

Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.sources import folders
from trendmood.sources.tables import stream_table
from trendmood.workspace import cached

CONNECTOR = "kafka"
SUBSCRIPTION_KINDS = ("subscribe", "subscribePattern", "assign")
MESSAGE_KEY = ["record_id", "record_ts"]


@dataclass(frozen=True)
class Subscription:
    """A Kafka topic subscription: ``kind`` is the connector option name and ``topics`` is its value."""

    kind: str
    topics: str

    def __post_init__(self):
        if self.kind not in SUBSCRIPTION_KINDS:
            raise ValueError(
                f"The kind of a subscription must be one of {', '.join(SUBSCRIPTION_KINDS)}."
            )


def project_envelope(kafka_records: DataFrame) -> DataFrame:
    """Map Kafka records to the feed schema, taking the ID and timestamp from the headers set by :class:`MessageSink`.

    Records from other producers fall back to the Kafka timestamp and an offset-derived ID, which together are unique.
    """

    def header_expr(name: str) -> str:
        return f"try_cast(string(get(filter(headers, header -> header.key = '{name}'), 0).value) AS bigint)"

    fallback_id_expr = (
        "shiftleft(offset, 20) + pmod(bigint(hash(topic)) + partition, 1048576)"
    )
    return kafka_records.selectExpr(
        f"coalesce({header_expr('record_id')}, {fallback_id_expr}) AS record_id",
        "key AS record_key",
        "value AS record_value",
        f"coalesce(timestamp_micros({header_expr('record_micros')}), timestamp) AS record_ts",
        "current_timestamp() AS arrived_at",
    )


def read_score_stream(
    spark: SparkSession,
    source: str,
    subscription: Subscription | None = None,
    resend_hours: int = 24,
    **options: str,
) -> DataFrame:
    """Stream the feed from ``source``: Kafka bootstrap servers if ``subscription`` is set, otherwise a folder.

    Kafka messages that a restarted publisher resends within ``resend_hours`` are deduplicated, which keeps that
    period's IDs in state; 0 disables deduplication. ``options`` are passed to the Spark source, for example
    ``startingOffsets`` or ``maxFilesPerTrigger``.
    """
    if subscription is None:
        return stream_table(spark, source, "score_records", **options)
    options |= {
        "kafka.bootstrap.servers": source,
        subscription.kind: subscription.topics,
        "includeHeaders": "true",
    }
    records = project_envelope(
        spark.readStream.format(CONNECTOR).options(**options).load()
    )
    if not resend_hours:
        return records
    # The watermark uses processing time, so no record is ever dropped as late.
    return records.withWatermark(
        "arrived_at", f"{resend_hours} hours"
    ).dropDuplicatesWithinWatermark(MESSAGE_KEY)


def as_kafka_records(records: DataFrame) -> DataFrame:
    """Convert feed records to Kafka records, with the stable ID and the timestamp in headers.

    The timestamp needs a header because Spark's connector cannot set a Kafka record's timestamp.
    """
    headers = {"record_id": "record_id", "record_micros": "unix_micros(record_ts)"}
    entries = ", ".join(
        f"('{name}' AS key, binary(string({value})) AS value)"
        for name, value in headers.items()
    )
    return records.selectExpr(
        "record_key AS key", "record_value AS value", f"array({entries}) AS headers"
    )


@dataclass(frozen=True)
class MessageSink:
    """A sink that writes messages to the Kafka ``topic`` on ``servers``, or to ``folder`` if no broker is configured.

    Folder delivery is exactly-once. Kafka delivery is at-least-once: the folder stores a delivery receipt for each
    message, and a batch is resent if the job stops between sending it and writing its receipts. Resent messages
    keep their IDs, so :func:`read_score_stream` can deduplicate them.
    """

    folder: str
    servers: str | None = None
    topic: str | None = None

    def __post_init__(self):
        if bool(self.servers) != bool(self.topic):
            raise ValueError("A broker needs both servers and a topic.")

    def open(self, spark: SparkSession) -> None:
        """Create the folder so that consumers can start before the first message is published."""
        folders.make_dirs(spark, self.folder)

    def publish(
        self, messages: DataFrame, sender: str, batch_id: int | None = None
    ) -> None:
        """Publish rows containing ``record_key, record_value, record_ts`` and columns that identify each message.

        Batch IDs are scoped to ``sender``, so senders can share a sink. ``batch_id`` defaults to the sender's next ID.
        """
        spark = messages.sparkSession
        path = f"{self.folder}/sender={sender}"
        batch_id = folders.last_batch(spark, path) + 1 if batch_id is None else batch_id
        record_id = F.xxhash64(
            F.lit(sender), *messages.drop("record_key", "record_value").columns
        )
        records = messages.withColumns(
            {"record_id": record_id, "arrived_at": F.current_timestamp()}
        )
        if not self.servers:
            folders.append_batch(records, path, batch_id)
        elif not folders.has_batch(spark, path, batch_id):
            with cached(records):
                options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
                as_kafka_records(records).write.format(CONNECTOR).mode(
                    "append"
                ).options(**options).save()
                folders.append_batch(
                    records.drop("record_key", "record_value"), path, batch_id
                )

    def published(
        self, spark: SparkSession, schema: str, sender: str | None = None
    ) -> DataFrame:
        """Read the ``schema`` columns of the published messages (receipts for Kafka), optionally for one ``sender``."""
        return folders.read_output(
            spark, f"{self.folder}/sender={sender}" if sender else self.folder, schema
        )
