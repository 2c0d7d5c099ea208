"""Queries that run a streaming job over an entire table and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from trendmood.functions.text import character_pairs
from trendmood.jobs.application import read_leaderboards, run_application
from trendmood.operators.messages import read_score_event
from trendmood.operators.naive_bayes import train_naive_bayes
from trendmood.operators.preprocessing import Preprocessing
from trendmood.plans.inputs import QueryInputs
from trendmood.sources.feed import MessageSink
from trendmood.sources.models import load_model, save_model
from trendmood.streaming import (
    alerts,
    archive,
    live,
    model_updates,
    page_matches,
    publisher,
    shadow,
    topics,
    windows,
)


def pages_to_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: train, score the stored pages, publish the scores and rank topics per window."""
    inputs = QueryInputs(spark, data_dir)
    run_application(
        inputs.table("train_lines"),
        inputs.preprocessing,
        inputs.page_stream(),
        inputs.output,
    )
    return read_leaderboards(spark, inputs.output)


def publish_post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one score message per post in each snapshot, then read back and decode the messages."""
    inputs = QueryInputs(spark, data_dir)
    sink = MessageSink(f"{inputs.output}/messages")
    publisher.score_page_stream(
        inputs.page_stream(), inputs.saved_model, sink, inputs.output
    ).awaitTermination()
    messages = sink.published(spark, publisher.MESSAGE_SCHEMA)
    return messages.withColumn(
        "event", read_score_event(messages.record_value)
    ).selectExpr(
        "snapshot_id",
        "entry_pos",
        "post_pos",
        "string(record_key) AS record_key",
        "record_ts",
        "event.title",
        "event.time AS event_time",
        "event.sentiment_score",
    )


def live_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final live table: topic means for the last window that ended before the feed's latest record."""
    inputs = QueryInputs(spark, data_dir)
    records = inputs.stream("score_records")
    live.start_live_result(
        records, inputs.output, clock=live.feed_clock, every_seconds=None
    ).awaitTermination()
    return live.query_live_table(spark)


def sliding_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic means in 30-second windows that slide every 10 seconds. Late records are never dropped."""
    inputs = QueryInputs(spark, data_dir)
    windows.start_sliding_windows(
        inputs.stream("score_records"), inputs.output
    ).awaitTermination()
    return windows.read_sliding_windows(spark, inputs.output)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window's topic means once, 30 seconds after the window ends, using bounded state."""
    inputs = QueryInputs(spark, data_dir)
    windows.start_closed_windows(
        inputs.spread_stream("score_records"), inputs.output
    ).awaitTermination()
    return windows.read_closed_windows(spark, inputs.output)


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts as they arrive and compute ten-minute topic means, bypassing the message feed."""
    inputs = QueryInputs(spark, data_dir)
    windows.start_post_windows(
        inputs.stream("posts"), inputs.saved_model, inputs.output
    ).awaitTermination()
    return windows.read_sliding_windows(spark, inputs.output).drop("window_end")


def stream_shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict incoming posts' class probabilities and labels with the live and character bigram shadow models."""
    inputs = QueryInputs(spark, data_dir)
    shadow_path = f"{inputs.output}/shadow_model"
    save_model(
        train_naive_bayes(
            inputs.labeled("train_lines"), Preprocessing(tokenizer=character_pairs)
        ),
        shadow_path,
    )
    query = shadow.start_shadow_scoring(
        inputs.stream("posts"), inputs.saved_model, shadow_path, inputs.output
    )
    query.awaitTermination()
    return shadow.read_shadow_scores(spark, inputs.output)


def stream_archive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed's valid messages, deduplicating redeliveries, and return the archive."""
    inputs = QueryInputs(spark, data_dir)
    archive.start_archive(
        inputs.stream("score_records"), inputs.output
    ).awaitTermination()
    return archive.read_archive(spark, inputs.output)


def stream_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire feed and return the lookup table of each topic's running mean and latest score."""
    inputs = QueryInputs(spark, data_dir)
    topics.start_topic_totals(
        inputs.spread_stream("score_records"), inputs.output
    ).awaitTermination()
    return topics.read_topic_totals(spark, inputs.output)


def stream_topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each topic's records into bursts with gaps of at most 60 seconds, and return their mean scores."""
    inputs = QueryInputs(spark, data_dir)
    topics.start_topic_bursts(
        inputs.stream("score_records"), inputs.output
    ).awaitTermination()
    return topics.read_topic_bursts(spark, inputs.output)


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a topic's sliding-window mean over five or more records falls below 0.3."""
    inputs = QueryInputs(spark, data_dir)
    alerts.start_negative_alerts(
        inputs.stream("score_records"), inputs.output
    ).awaitTermination()
    return alerts.read_negative_alerts(spark, inputs.output)


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the saved model incrementally as labeled lines arrive, and return its non-zero counts."""
    inputs = QueryInputs(spark, data_dir)
    lines = inputs.stream("train_lines")
    model_path = f"{inputs.output}/model"
    model_updates.start_model_updates(
        lines, inputs.preprocessing, model_path, inputs.output
    ).awaitTermination()
    return load_model(spark, model_path).parameters().filter("n > 0")


def stream_match_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two streams to find each topic's first search page within ten minutes of its board, or null if none."""
    inputs = QueryInputs(spark, data_dir)
    board_pages = inputs.spread_stream("board_pages")
    search_pages = inputs.stream("search_pages")
    page_matches.start_page_matches(
        board_pages, search_pages, inputs.output
    ).awaitTermination()
    return page_matches.read_page_matches(spark, inputs.output)
