"""Score archived posts with a saved model and write the results to a table or the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.jobs.training import read_calibration
from trendmood.operators.calibration import calibrated_topic_means
from trendmood.operators.messages import encode_messages
from trendmood.operators.naive_bayes import score_sentiment
from trendmood.operators.posts import with_topic_and_text
from trendmood.sources.feed import MessageSink
from trendmood.sources.folders import Versions
from trendmood.sources.models import load_model
from trendmood.sources.upsert_table import UpsertTable, make_latest_version_merge
from trendmood.workspace import repartition_if_small

_BACKFILL = "backfill"


def _scores_table(spark: SparkSession, output: str) -> UpsertTable:
    schema = (
        "post_id bigint, title string, score double, model_version int, load_id int"
    )
    return UpsertTable(
        spark,
        f"{output}/post_scores",
        schema,
        make_latest_version_merge(["post_id"], "load_id"),
    )


def read_post_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read a snapshot of each post's latest ``score`` and its ``model_version``, unaffected by later upserts."""
    return _scores_table(spark, output).read().drop("load_id")


def upsert_post_scores(posts: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score ``posts`` with the current model, upsert them by ``post_id``, and return the updated table.

    Posts that are not in ``posts`` keep their scores, and rerunning the same update leaves all scores unchanged.
    """
    spark = posts.sparkSession
    version = Versions(spark, model_path).latest()
    scores = score_sentiment(
        repartition_if_small(posts.select("post_id", "title", "text")),
        load_model(spark, model_path, version),
    )
    table = _scores_table(spark, output)
    load_id = table.last_batch() + 1
    table.upsert(
        scores.withColumns(
            {"model_version": F.lit(version), "load_id": F.lit(load_id)}
        ),
        load_id,
    )
    return read_post_scores(spark, output)


def compute_calibrated_means(posts: DataFrame, model_path: str) -> DataFrame:
    """Compute each topic's raw and calibrated mean score using the saved model and its calibration curve."""
    spark = posts.sparkSession
    topic_posts = with_topic_and_text(
        repartition_if_small(posts.select("post_id", "title", "text"))
    )
    scores = score_sentiment(topic_posts, load_model(spark, model_path))
    return calibrated_topic_means(scores, read_calibration(spark, model_path))


def backfill_messages(
    posts: DataFrame, model_path: str, sink: MessageSink, key: Column | None = None
) -> None:
    """Publish a message for each unpublished post that has a title and score, using ``seen_at`` as the event time."""
    spark = posts.sparkSession
    published_ids = sink.published(spark, "post_id bigint", _BACKFILL)
    candidates = with_topic_and_text(repartition_if_small(posts)).selectExpr(
        "post_id", "title", "seen_at AS record_ts", "text"
    )
    scores = score_sentiment(
        candidates.join(published_ids, "post_id", "left_anti"),
        load_model(spark, model_path),
    )
    sink.publish(encode_messages(scores.filter("score IS NOT NULL"), key), _BACKFILL)
