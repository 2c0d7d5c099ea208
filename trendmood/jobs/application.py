"""End-to-end pipeline job, from labelled lines and stored pages to leaderboards."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.jobs.training import train_and_save
from trendmood.operators.preprocessing import Preprocessing
from trendmood.operators.windows import (
    LEADERBOARD_SCHEMA,
    Windowing,
    sums_to_means,
    rank_topics,
)
from trendmood.sources.day_table import DayTable
from trendmood.sources.exports import export_snapshot, export_versions
from trendmood.sources.feed import MessageSink, read_score_stream
from trendmood.sources.folders import Versions
from trendmood.streaming.publisher import score_page_stream
from trendmood.streaming.windows import start_sliding_windows, get_window_table


def run_application(
    train_lines: DataFrame,
    preprocessing: Preprocessing,
    pages: DataFrame,
    output: str,
    windowing: Windowing = Windowing(),
    retrain: bool = False,
) -> None:
    """Train, publish one message per post in the ``pages`` stream, aggregate by window, rank and export.

    Stages exchange data through folders under ``output`` and each has its own checkpoint there, so rerunning after
    an interruption or after new pages arrive is incremental: the saved model is reused unless ``retrain`` is set,
    and only days with new messages are re-ranked. The export contains the last window that had ended when the
    latest message was sent.
    """
    spark = train_lines.sparkSession
    model_path = f"{output}/model"
    consumer_output = f"{output}/consumer"
    if retrain or Versions(spark, model_path).latest() < 0:
        train_and_save(train_lines, None, preprocessing, model_path)

    sink = MessageSink(f"{output}/messages")
    score_page_stream(pages, model_path, sink, f"{output}/publisher").awaitTermination()
    start_sliding_windows(
        read_score_stream(spark, sink.folder), consumer_output, windowing
    ).awaitTermination()

    # The number of processed message batches serves as both the leaderboard load ID and the export version.
    windows = get_window_table(spark, consumer_output)
    leaderboards = _leaderboards_table(spark, output)
    n_batches = windows.last_batch() + 1
    exports = export_versions(spark, output)
    if changed_days := windows.days_changed_after(leaderboards.last_load() - 1):
        leaderboards.replace_days(
            rank_topics(sums_to_means(windows.read(days=changed_days))), n_batches
        )
    if exports.latest() < n_batches:
        export_snapshot(_get_last_ended_window(leaderboards), exports, n_batches)


def read_leaderboards(spark: SparkSession, output: str) -> DataFrame:
    return _leaderboards_table(spark, output).read()


def _leaderboards_table(spark: SparkSession, output: str) -> DayTable:
    return DayTable(spark, f"{output}/leaderboards", LEADERBOARD_SCHEMA, "window_end")


def _get_last_ended_window(leaderboards: DayTable) -> DataFrame:
    """Return the rows of the last completed window, whose end equals the latest window's start."""
    latest_day_df = leaderboards.read(sorted(leaderboards.days())[-1:])
    window_end_seconds = (
        latest_day_df.agg(F.unix_seconds(F.max("window_start"))).first()[0] or 0
    )
    window_day_df = leaderboards.read(
        [datetime.fromtimestamp(window_end_seconds, UTC).date()]
    )
    return window_day_df.filter(
        F.col("window_end") == F.timestamp_seconds(F.lit(window_end_seconds))
    )
