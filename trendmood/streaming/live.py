"""Live mean score per topic over the most recently ended window, published as a temp view and a CSV export."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.functions.clock import period_start
from trendmood.operators.messages import decode_with_raw_rejects, rejected_records
from trendmood.operators.windows import (
    Windowing,
    merge_sums,
    sums_to_means,
    window_bounds,
)
from trendmood.sources import folders
from trendmood.sources.exports import export_snapshot, export_versions
from trendmood.sources.folders import Versions
from trendmood.sources.quarantine import write_quarantine
from trendmood.streaming.batches import StreamJob, drain_batch
from trendmood.workspace import cached, repartition_if_small

LIVE_TABLE = "live_topic_sentiment"

# A pane aggregates a title's scores over one slide interval. It is stored with the bounds of the published window.
_PANES_SCHEMA = "window_start timestamp, window_end timestamp, pane timestamp, title string, n bigint, total double"

# A clock maps the start of the latest record's pane to the current time, both in epoch seconds.
# It must be monotonically non-decreasing.
Clock = Callable[[int], int]


def wall_clock(newest_pane: int) -> int:
    """Return the processing time, for a feed that is consumed in real time."""
    return int(time.time())


def feed_clock(newest_pane: int) -> int:
    """Return the event time of the latest pane, for a feed that is replayed."""
    return newest_pane


def start_live_result(
    records: DataFrame,
    output: str,
    table_name: str = LIVE_TABLE,
    clock: Clock = wall_clock,
    windowing: Windowing = Windowing(),
    every_seconds: int | None = 10,
) -> StreamingQuery:
    """Maintain the temp view ``table_name`` in the stream's session, and replace its export on each refresh.

    Panes before the published window can no longer affect the result and are evicted, even if late records arrive
    for them. This bounds the state to about one window without a watermark that could drop relevant records.
    While the feed is idle, such as between crawls, the last result remains available.
    """
    spark = records.sparkSession
    # Retain earlier versions, which queries on the view may still be reading.
    pane_versions = Versions(spark, f"{output}/panes", keep=30)
    exports = export_versions(spark, output)

    def read_panes() -> DataFrame:
        return (
            pane_versions.read(_PANES_SCHEMA)
            if pane_versions.latest() >= 0
            else folders.empty_dataframe(spark, _PANES_SCHEMA)
        )

    def refresh_view() -> DataFrame:
        result = sums_to_means(
            merge_sums(
                read_panes().filter("pane < window_end"),
                "window_start",
                "window_end",
                "title",
            )
        )
        result.createOrReplaceTempView(table_name)
        return result

    def merge_panes(scores: DataFrame) -> DataFrame:
        new_panes = scores.select(
            period_start("record_ts", windowing.slide).alias("pane"),
            "title",
            F.lit(1),
            "score",
        )
        panes = read_panes().select("pane", "title", "n", "total").union(new_panes)
        newest_pane = panes.agg(F.unix_seconds(F.max("pane"))).first()[0]
        start, end = windowing.last_ended(clock(newest_pane or 0))
        return merge_sums(
            panes.filter(f"pane >= timestamp_seconds({start})"),
            *window_bounds(start, end),
            "pane",
            "title",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > pane_versions.latest():
            with cached(
                decode_with_raw_rejects(repartition_if_small(batch_df))
            ) as decoded:
                write_quarantine(rejected_records(decoded), output, batch_id)
                pane_versions.replace(merge_panes(decoded.filter("is_valid")), batch_id)
        else:
            drain_batch(batch_df)
        export_snapshot(refresh_view(), exports)

    refresh_view()
    return StreamJob("live", output, every_seconds).for_each_batch(
        records.drop("record_key", "arrived_at"), process_batch
    )


def query_live_table(spark: SparkSession, table_name: str = LIVE_TABLE) -> DataFrame:
    """Return the live result as of the latest refresh."""
    return spark.table(table_name)
