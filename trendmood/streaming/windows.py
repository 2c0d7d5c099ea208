"""Streaming jobs that write windowed mean scores per topic to durable tables.

With unbounded lateness, Spark's state store would have to retain every window indefinitely. Jobs that accept
arbitrarily late records are therefore stateless: each micro-batch is aggregated into partial sums, which are merged
into the table. With bounded lateness, a watermark lets Spark emit each window and evict its state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendmood.operators.messages import decode_valid_scores
from trendmood.operators.naive_bayes import score_sentiment
from trendmood.operators.posts import with_topic_and_text
from trendmood.operators.windows import (
    WINDOW_KEY,
    WINDOW_MEANS_SCHEMA,
    WINDOW_SUMS_SCHEMA,
    Windowing,
    merge_sums,
    sums_to_means,
    window_sums,
)
from trendmood.sources import folders
from trendmood.sources.feed import MESSAGE_KEY
from trendmood.sources.models import load_model
from trendmood.sources.upsert_table import UpsertTable
from trendmood.streaming.batches import StreamJob
from trendmood.workspace import repartition_if_small


def get_window_table(spark: SparkSession, output: str) -> UpsertTable:
    def merge_window_sums(sums_df: DataFrame) -> DataFrame:
        return merge_sums(sums_df, *WINDOW_KEY)

    return UpsertTable(
        spark,
        f"{output}/windows",
        WINDOW_SUMS_SCHEMA,
        merge_window_sums,
        instant="window_end",
    )


def read_sliding_windows(spark: SparkSession, output: str) -> DataFrame:
    """Return the current mean score for each window and title from the table under ``output``."""
    return sums_to_means(get_window_table(spark, output).read())


def start_sliding_windows(
    records: DataFrame,
    output: str,
    windowing: Windowing = Windowing(),
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains windowed mean scores per topic, accepting arbitrarily late records."""
    table = get_window_table(records.sparkSession, output)

    def aggregate_batch(batch_df: DataFrame, _: int) -> DataFrame:
        return window_sums(
            decode_valid_scores(repartition_if_small(batch_df)), windowing
        )

    return StreamJob("windows", output, every_seconds).upsert(
        records.select("record_value", "record_ts"), table, aggregate_batch
    )


def start_post_windows(
    posts: DataFrame,
    model_path: str,
    output: str,
    windowing: Windowing = Windowing(600, 600),
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Start a query that scores posts with the saved model and maintains windowed mean scores per topic.

    Posts are windowed by ``seen_at`` and processed directly, bypassing the feed.
    """
    model = load_model(posts.sparkSession, model_path)
    table = get_window_table(posts.sparkSession, output)

    def aggregate_batch(batch_df: DataFrame, _: int) -> DataFrame:
        return window_sums(
            score_sentiment(repartition_if_small(batch_df), model), windowing
        )

    timestamped_df = with_topic_and_text(posts).selectExpr(
        "post_id", "title", "seen_at AS record_ts", "text"
    )
    return StreamJob("post-windows", output, every_seconds).upsert(
        timestamped_df, table, aggregate_batch
    )


def start_closed_windows(
    records: DataFrame,
    output: str,
    windowing: Windowing = Windowing(),
    wait_seconds: int = 30,
    every_seconds: int | None = None,
    drop_resends: bool = False,
) -> StreamingQuery:
    """Start a query that appends each window's final topic means once the watermark passes the window end.

    ``wait_seconds`` is the watermark delay. Each window is emitted once, and its state is then evicted.

    A stream can have only one watermark, so read from a broker with ``resend_hours=0`` and set ``drop_resends``
    instead. This deduplicates messages and also drops any that are more than ``wait_seconds`` late.
    """
    scores_df = decode_valid_scores(records).withWatermark(
        "record_ts", f"{wait_seconds} seconds"
    )
    scores_df = scores_df.dropDuplicates(MESSAGE_KEY) if drop_resends else scores_df
    writer = StreamJob("closed-windows", output, every_seconds).writer(
        sums_to_means(window_sums(scores_df, windowing))
    )
    return writer.format("parquet").start(f"{output}/closed_windows")


def read_closed_windows(spark: SparkSession, output: str) -> DataFrame:
    return folders.read_output(spark, f"{output}/closed_windows", WINDOW_MEANS_SCHEMA)
