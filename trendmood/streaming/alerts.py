"""Alerts raised when a topic's sliding-window mean score crosses the negative threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.functions.clock import add_seconds
from trendmood.operators.messages import decode_valid_scores
from trendmood.operators.trends import flag_negative_transitions
from trendmood.operators.windows import (
    Windowing,
    sums_to_means,
    between_seconds,
    window_sums,
)
from trendmood.sources.day_table import collect_distinct_days
from trendmood.sources.upsert_table import UpsertTable, make_latest_version_merge
from trendmood.streaming.batches import StreamJob
from trendmood.streaming.windows import get_window_table
from trendmood.workspace import materialize, repartition_if_small

_KEY_COLUMNS = ["title", "window_end"]
_SCHEMA = "title string, window_end timestamp, n bigint, avg_score double, is_alert boolean, batch_id bigint"


def _get_alert_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{output}/alerts",
        _SCHEMA,
        make_latest_version_merge(_KEY_COLUMNS, "batch_id"),
        instant="window_end",
    )


def _shift_window_keys(windows: DataFrame, offsets: list[int]) -> DataFrame:
    """Return the window keys with ``window_end`` shifted by each of ``offsets``, in seconds."""
    exploded = windows.select(*_KEY_COLUMNS, F.explode(F.lit(offsets)).alias("shift"))
    return exploded.select(
        "title", add_seconds("window_end", F.col("shift")).alias("window_end")
    )


def start_negative_alerts(
    records: DataFrame,
    output: str,
    windowing: Windowing = Windowing(),
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain one alert per run of consecutive negative windows. Late records may add, update or retract an alert.

    Each batch re-evaluates only the changed windows and their successors, and reads only the day partitions needed.
    """
    window_table = get_window_table(records.sparkSession, output)
    alert_table = _get_alert_table(records.sparkSession, output)
    slide = windowing.slide

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_sums = materialize(
            window_sums(decode_valid_scores(repartition_if_small(batch_df)), windowing)
        )
        window_table.upsert(batch_sums, batch_id)
        min_end, max_end = batch_sums.agg(
            F.unix_seconds(F.min("window_end")), F.unix_seconds(F.max("window_end"))
        ).first()
        if min_end is None:
            return
        in_range = between_seconds("window_end", min_end - slide, max_end + slide + 1)
        lookup_keys = _shift_window_keys(batch_sums, [-slide, 0, slide])
        days = collect_distinct_days(lookup_keys, "window_end")
        merged_sums = window_table.read(
            lambda df: df.filter(in_range).join(lookup_keys, _KEY_COLUMNS, "left_semi"),
            days,
        )
        existing_alerts = (
            alert_table.read(days=days)
            .filter(in_range)
            .selectExpr(*_KEY_COLUMNS, "is_alert AS was_alert")
        )
        updates = (
            flag_negative_transitions(sums_to_means(merged_sums), windowing)
            .join(_shift_window_keys(batch_sums, [0, slide]), _KEY_COLUMNS, "left_semi")
            .join(existing_alerts, _KEY_COLUMNS, "left")
            .filter("is_alert OR was_alert")
        )
        alert_table.upsert(
            updates.selectExpr(
                *_KEY_COLUMNS, "n", "avg_score", "is_alert", f"{batch_id}L AS batch_id"
            ),
            batch_id,
        )

    job = StreamJob("alerts", output, every_seconds)
    return job.for_each_batch(
        records.select("record_value", "record_ts"), update_alerts
    )


def read_negative_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts that have not been retracted."""
    return (
        _get_alert_table(spark, output)
        .read()
        .filter("is_alert")
        .drop("is_alert", "batch_id")
    )
