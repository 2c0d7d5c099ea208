"""Maintain the score history, keeping it small by downsampling old records to hourly and then daily aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_start,
    utc_day,
)
from trendmood.operators.windows import sums_to_means
from trendmood.sources.day_table import DayTable, collect_distinct_days

_HISTORY_SCHEMA = "first_record_id bigint, tier string, period_start timestamp, title string, n bigint, total double"
_TIER_SECONDS = {"hour": SECONDS_PER_HOUR, "day": SECONDS_PER_DAY}


def history_table(spark: SparkSession, output: str) -> DayTable:
    return DayTable(spark, f"{output}/history", _HISTORY_SCHEMA, "period_start")


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """Read recent raw records and older hourly or daily aggregates per title, with ``n`` and ``avg_score``."""
    return sums_to_means(history_table(spark, output).read())


def load_history(archived: DataFrame, history: DayTable) -> None:
    """Load the feed archive into the history table, overwriting the day partitions it covers.

    A downsampled day is skipped unless the archive has more records for it than its aggregates count. In that case
    it is re-aggregated from the archive at its existing tier. All partitions are replaced atomically.
    """
    columns = (
        "record_id AS first_record_id",
        "record_ts AS period_start",
        "title",
        "1L AS n",
        "score AS total",
    )
    records = archived.selectExpr(*columns, "'raw' AS tier")
    day = utc_day("period_start")
    stored_counts = (
        history.read()
        .filter("tier != 'raw'")
        .groupBy(day.alias("day"), "tier")
        .agg(F.sum("n").alias("n"))
    )
    downsampled = stored_counts.collect()
    is_downsampled = day.isin([row.day for row in downsampled])
    archived_counts = dict(
        records.filter(is_downsampled).groupBy(day).count().collect()
    )

    updates = records.filter(~is_downsampled)
    for tier in _TIER_SECONDS:
        stale_days = [
            row.day
            for row in downsampled
            if row.tier == tier and archived_counts.get(row.day, 0) > row.n
        ]
        updates = updates.unionByName(
            _aggregate_to_tier(records.filter(day.isin(stale_days)), tier)
        )
    history.replace_days(updates)


def downsample_history(
    history: DayTable, today: date, hourly_from: int = 2, daily_from: int = 7
) -> set[date]:
    """Downsample old day partitions and return the days that were rewritten.

    Days at least ``hourly_from`` days old are aggregated by hour, and those at least ``daily_from`` days old by day.
    Daily counts and means are preserved. Days already at their target tier are skipped and the rest are replaced
    atomically, so a run can safely be interrupted, repeated or skipped.
    """

    def find_eligible_days(min_age_days: int, finer_tiers: list[str]) -> set[date]:
        old_records = history.read(
            {day for day in history.days() if (today - day).days >= min_age_days}
        )
        return collect_distinct_days(
            old_records.filter(F.col("tier").isin(finer_tiers)), "period_start"
        )

    to_daily = find_eligible_days(daily_from, ["raw", "hour"])
    to_hourly = find_eligible_days(hourly_from, ["raw"]) - to_daily
    if to_daily or to_hourly:
        history.replace_days(
            _aggregate_to_tier(history.read(to_daily), "day").union(
                _aggregate_to_tier(history.read(to_hourly), "hour")
            )
        )
    return to_daily | to_hourly


def _aggregate_to_tier(df: DataFrame, tier: str) -> DataFrame:
    period = period_start("period_start", _TIER_SECONDS[tier]).alias("period_start")
    aggregates = (
        F.min("first_record_id").alias("first_record_id"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
    )
    return df.groupBy(period, "title").agg(*aggregates).withColumn("tier", F.lit(tier))
