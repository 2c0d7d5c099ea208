"""Feed producer that reads landed pages and publishes one score message per post."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendmood.jobs.pages import load_landed_pages
from trendmood.operators.messages import encode_messages
from trendmood.operators.naive_bayes import score_sentiment
from trendmood.operators.pages import posts_by_topic
from trendmood.sources.feed import MessageSink
from trendmood.sources.models import load_model
from trendmood.streaming.batches import StreamJob, get_stream_id

MESSAGE_SCHEMA = "snapshot_id bigint, entry_pos int, post_pos int, record_key binary, record_value binary, record_ts timestamp"


def score_page_stream(
    pages: DataFrame,
    model_path: str,
    sink: MessageSink,
    output: str,
    key: Column | None = None,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Score the posts of every topic in a ``landed_pages`` stream and publish the scores.

    The job is stateless, so all pages of a snapshot must arrive in the same micro-batch; ``land_pages`` guarantees
    this for any ``maxFilesPerTrigger``. A message's timestamp is the fetch time of its search page. Invalid pages,
    entries and cards are quarantined, as are search pages with no matching board.
    """
    model = load_model(pages.sparkSession, model_path)
    sink.open(pages.sparkSession)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        boards, searches = load_landed_pages(batch_df, output, batch_id)
        posts = posts_by_topic(boards, searches).selectExpr(
            "snapshot_id",
            "entry_pos",
            "post_pos",
            "title",
            "fetched_at AS record_ts",
            "text",
        )
        sink.publish(
            encode_messages(score_sentiment(posts, model), key),
            get_stream_id(batch_df),
            batch_id,
        )

    return StreamJob("publisher", output, every_seconds).for_each_batch(
        pages, publish_batch
    )
