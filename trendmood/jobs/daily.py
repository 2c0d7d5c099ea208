"""Tables with one row per topic and day, updated by incremental daily loads."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.clock import utc_day
from trendmood.operators.messages import decode_with_raw_rejects, rejected_records
from trendmood.operators.sketches import TEXT_SKETCH_SCHEMA, merge_text_sketches
from trendmood.operators.windows import sums_to_means
from trendmood.sources import folders
from trendmood.sources.quarantine import write_quarantine, quarantine_path
from trendmood.sources.upsert_table import UpsertTable
from trendmood.workspace import materialize, repartition_if_small

_SUMS_SCHEMA = (
    "utc_day date, title string, n bigint, total double, last_arrived_at timestamp"
)


def _merge_sums(sums: DataFrame, *also_by: str) -> DataFrame:
    return sums.groupBy("utc_day", "title", *also_by).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.max("last_arrived_at").alias("last_arrived_at"),
    )


def _sentiment_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/daily_sentiment", _SUMS_SCHEMA, _merge_sums)


def _end_of_day(day: date) -> Column:
    return F.expr(f"TIMESTAMP '{date.fromordinal(day.toordinal() + 1)} 00:00:00Z'")


def _filter_unloaded_records(records: DataFrame, last_load_id: int) -> DataFrame:
    """Return the records that arrived after the last loaded date. A load ID is the ordinal of its arrival date."""
    return (
        records
        if last_load_id < 0
        else records.filter(
            F.col("arrived_at") >= _end_of_day(date.fromordinal(last_load_id))
        )
    )


def load_daily_sentiment(
    records: DataFrame, output: str, through: date | None = None
) -> list[date]:
    """Upsert the feed into the daily table, one increment per UTC arrival date, and return the dates loaded.

    A late-arriving record updates the row for its event date. Dates already loaded are skipped on read, so reruns
    are idempotent and an interrupted run resumes where it stopped. Each date is loaded only once: if records are
    still arriving, set ``through`` to the last complete date.
    """
    spark = records.sparkSession
    table = _sentiment_table(spark, output)
    pending = _filter_unloaded_records(records, table.last_batch())
    if through:
        pending = pending.filter(F.col("arrived_at") < _end_of_day(through))

    # Decode all pending dates in one pass.
    decoded = materialize(decode_with_raw_rejects(repartition_if_small(pending)))
    sums = decoded.filter("is_valid").select(
        utc_day("arrived_at").alias("arrival_day"),
        utc_day("record_ts").alias("utc_day"),
        "title",
        F.lit(1).alias("n"),
        F.col("score").alias("total"),
        F.col("arrived_at").alias("last_arrived_at"),
    )
    increments = materialize(
        _merge_sums(sums, "arrival_day"), partition_by="arrival_day"
    )

    # Safe to collect: one row per calendar date, regardless of the record count.
    days = sorted(
        row[0] for row in decoded.select(utc_day("arrived_at")).distinct().collect()
    )
    if days:
        quarantine_candidates = _filter_unloaded_records(
            decoded, folders.last_batch(spark, quarantine_path(output))
        )
        write_quarantine(
            rejected_records(quarantine_candidates), output, days[-1].toordinal()
        )
    for day in days:
        table.upsert(
            increments.filter(f"arrival_day = DATE '{day}'").drop("arrival_day"),
            day.toordinal(),
        )
    return days


def read_daily_sentiment(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily sentiment table as ``utc_day, title, n, avg_score, last_arrived_at``."""
    return sums_to_means(_sentiment_table(spark, output).read())


def text_sketch_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of text sketches per title and day. Upserts merge new sketches into the existing ones."""
    return UpsertTable(
        spark, f"{output}/text_sketches", TEXT_SKETCH_SCHEMA, merge_text_sketches
    )
