"""Batch queries over the stored score feed and over archived exports of the live result."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendmood.jobs import history
from trendmood.jobs.charts import chart_result_files
from trendmood.jobs.daily import load_daily_sentiment, read_daily_sentiment
from trendmood.operators import result_files, sketches, trends, windows
from trendmood.operators.delays import lateness_profile
from trendmood.operators.messages import (
    decode_records,
    latest_valid_epoch_second,
    decode_valid_scores,
)
from trendmood.plans.inputs import QueryInputs
from trendmood.workspace import repartition_if_small


def decode_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the title and score of every delivered message, applying defaults and flagging invalid messages."""
    decoded = decode_records(
        repartition_if_small(QueryInputs(spark, data_dir).table("score_records"))
    )
    return decoded.select("record_id", "record_ts", "is_valid", "title", "score")


def sentiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by mean score in 30-second windows that slide every 10 seconds."""
    return windows.rank_topics(
        windows.sums_to_means(
            windows.window_sums(QueryInputs(spark, data_dir).scores())
        )
    )


def leaderboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's bar chart series as parallel arrays of titles and score labels."""
    return windows.leaderboard_series(sentiment_leaderboard(spark, data_dir))


def latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics in the last window that had ended as of the feed's latest valid record, in batch mode."""
    records = QueryInputs(spark, data_dir).table("score_records")
    return windows.rank_topics(
        windows.latest_window(
            decode_valid_scores(records), latest_valid_epoch_second(records) or 0
        )
    )


def replay_live_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's replayed live result with its final result to show the effect of late records."""
    return windows.compare_live_and_final(QueryInputs(spark, data_dir).scores())


def record_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that would be late at several lateness thresholds, to help choose a watermark delay."""
    return lateness_profile(QueryInputs(spark, data_dir).table("score_records"))


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean sentiment by UTC hour, by day and overall, per topic and across all topics."""
    return trends.roll_up_scores(QueryInputs(spark, data_dir).scores())


def explain_mood_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the daily change in overall sentiment into each topic's score effect and volume mix effect."""
    return trends.decompose_sentiment_changes(QueryInputs(spark, data_dir).scores())


def topic_polarization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's polarization. A mid-range mean can come from opposite extremes or from neutral scores."""
    return trends.polarization(QueryInputs(spark, data_dir).scores())


def sentiment_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each burst of a topic's records with the previous one, flagging changes in the mean of 0.2 or more."""
    return trends.detect_sentiment_swings(QueryInputs(spark, data_dir).scores()).drop(
        "burst_end"
    )


def smoothed_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's exponentially weighted mean score at ten-minute intervals, with a one-hour half-life."""
    return trends.exponentially_weighted_means(QueryInputs(spark, data_dir).scores())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per topic and UTC day in bounded memory."""
    return sketches.score_quantiles(QueryInputs(spark, data_dir).scores())


def topic_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a table of daily topic means, one arrival date at a time, and return the table."""
    inputs = QueryInputs(spark, data_dir)
    load_daily_sentiment(inputs.table("score_records"), inputs.output)
    return read_daily_sentiment(spark, inputs.output)


def expire_score_history(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2024, 3, 14), date(2024, 3, 18)),
) -> DataFrame:
    """Load the deduplicated valid messages, downsample old ones on each run date, and return the history."""
    inputs = QueryInputs(spark, data_dir)
    history_table = history.history_table(spark, inputs.output)
    history.load_history(inputs.scores().drop("arrived_at").distinct(), history_table)
    for run_date in run_dates:
        history.downsample_history(history_table, run_date)
    return history.read_history(spark, inputs.output)


def read_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived CSV exports into typed rows with flattened window bounds, flagging invalid lines."""
    files = repartition_if_small(QueryInputs(spark, data_dir).table("result_files"))
    return result_files.result_lines(result_files.parse_result_files(files))


def result_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived export's bar chart as parallel arrays of titles and score labels, highest score first."""
    inputs = QueryInputs(spark, data_dir)
    return chart_result_files(inputs.table("result_files"), inputs.output)
