"""Deduplicated archive of valid feed messages, partitioned by UTC event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendmood.functions.clock import utc_day
from trendmood.operators.messages import decode_with_raw_rejects, rejected_records
from trendmood.sources import folders
from trendmood.sources.quarantine import write_quarantine
from trendmood.streaming.batches import StreamJob
from trendmood.workspace import cached, repartition_if_small

_SCHEMA = (
    "record_id bigint, record_ts timestamp, title string, score double, utc_day date"
)


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    archive = folders.read_output(spark, f"{output}/archive", _SCHEMA)
    return archive.select("record_id", "utc_day", "record_ts", "title", "score")


def _exclude_archived_messages(messages: DataFrame, archive_path: str) -> DataFrame:
    """Anti-join ``messages`` against the archive, listing only their day partitions and reading only their id range."""
    spark = messages.sparkSession
    min_id, max_id, days = messages.selectExpr(
        "min(record_id)", "max(record_id)", "collect_set(string(utc_day))"
    ).first()
    partition_paths = [
        path
        for day in days
        if folders.exists(spark, path := f"{archive_path}/utc_day={day}")
    ]
    if not partition_paths:
        return messages
    archived = spark.read.schema("record_id bigint, record_ts timestamp").parquet(
        *partition_paths
    )
    return messages.join(
        archived.filter(archived.record_id.between(min_id, max_id)),
        archived.columns,
        "left_anti",
    )


def start_archive(
    records: DataFrame, output: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Archive each valid message once, no matter how late a duplicate arrives, and quarantine invalid records.

    Messages are deduplicated against the archive itself, so the stream is stateless and batch replays are idempotent.
    """
    archive_path = f"{output}/archive"

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(decode_with_raw_rejects(repartition_if_small(batch_df))) as decoded:
            write_quarantine(rejected_records(decoded), output, batch_id)
            messages = decoded.filter("is_valid").select(
                "record_id",
                "record_ts",
                "title",
                "score",
                utc_day("record_ts").alias("utc_day"),
            )
            new_messages = _exclude_archived_messages(messages, archive_path).distinct()
            new_messages.hint("rebalance", "utc_day").write.mode("append").partitionBy(
                "utc_day"
            ).parquet(archive_path)

    job = StreamJob("archive", output, every_seconds)
    return job.for_each_batch(
        records.select("record_id", "record_value", "record_ts"), archive_batch
    )
