"""Streaming jobs that maintain per-topic tables of running totals and activity bursts (sessions)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.operators.messages import decode_valid_scores
from trendmood.operators.trends import (
    BURST_SUMS_SCHEMA,
    partial_burst_sums,
    join_bursts,
)
from trendmood.operators.windows import sums_to_means
from trendmood.sources.upsert_table import UpsertTable, make_latest_version_merge
from trendmood.streaming.batches import StreamJob
from trendmood.workspace import repartition_if_small

_TOTALS_SCHEMA = (
    "title string, n bigint, avg_score double, first_ts timestamp, last_ts timestamp, last_score double,"
    " batch_id bigint"
)


def _get_totals_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{output}/topic_totals",
        _TOTALS_SCHEMA,
        make_latest_version_merge(["title"], "batch_id"),
    )


def start_topic_totals(
    records: DataFrame, output: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Start a query that maintains each topic's running mean and latest score.

    The state store holds one row per title, and only updated rows are upserted.
    """
    table = _get_totals_table(records.sparkSession, output)
    totals_df = (
        decode_valid_scores(records)
        .groupBy("title")
        .agg(
            F.count("*").alias("n"),
            F.avg("score").alias("avg_score"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
            F.max_by("score", F.struct("record_ts", "record_id")).alias("last_score"),
        )
    )

    def add_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    return StreamJob("totals", output, every_seconds, mode="update").upsert(
        totals_df, table, add_batch_id
    )


def read_topic_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest totals for each title. Filters on ``title`` are pushed down to the scan."""
    return _get_totals_table(spark, output).read().drop("batch_id")


def _get_bursts_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/bursts", BURST_SUMS_SCHEMA, join_bursts)


def start_topic_bursts(
    records: DataFrame, output: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Start a query that maintains each topic's bursts.

    The table merges adjacent or overlapping bursts, so an arbitrarily late record can combine two existing ones.
    """
    table = _get_bursts_table(records.sparkSession, output)

    def aggregate_batch(batch_df: DataFrame, _: int) -> DataFrame:
        return partial_burst_sums(decode_valid_scores(repartition_if_small(batch_df)))

    return StreamJob("bursts", output, every_seconds).upsert(
        records.select("record_value", "record_ts"), table, aggregate_batch
    )


def read_topic_bursts(spark: SparkSession, output: str) -> DataFrame:
    return sums_to_means(_get_bursts_table(spark, output).read())
