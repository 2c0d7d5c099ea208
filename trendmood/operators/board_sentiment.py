"""Topic sentiment for each board snapshot, computed from parsed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.functions.scores import parse_heat
from trendmood.operators.naive_bayes import SentimentModel, score_sentiment
from trendmood.operators.pages import drop_pinned, posts_by_topic


def score_board_posts(
    boards: DataFrame, searches: DataFrame, model: SentimentModel
) -> DataFrame:
    """Compute the sentiment ``score`` of each topic's posts, excluding pinned topics and ads."""
    posts = drop_pinned(posts_by_topic(boards, searches)).drop(
        "organic_rank", "page_id"
    )
    return score_sentiment(posts, model)


def topic_mean_sentiment(scored_posts: DataFrame) -> DataFrame:
    """Return the post count and unweighted mean score for each board entry that has posts."""
    return scored_posts.groupBy("snapshot_id", "entry_pos", "title", "heat").agg(
        F.count("*").alias("n_posts"), F.avg("score").alias("mean_score")
    )


def board_mean_sentiment(topic_means: DataFrame) -> DataFrame:
    """Return the unweighted and heat-weighted average of the topic means for each snapshot.

    The weighted average is null if the total heat is null or zero.
    """
    return (
        topic_means.withColumn("weight", parse_heat("heat"))
        .groupBy("snapshot_id")
        .agg(
            F.count("*").alias("n_topics"),
            F.sum("weight").alias("total_heat"),
            F.avg("mean_score").alias("plain_mood"),
            F.expr(
                "try_divide(sum(weight * mean_score), sum(weight)) AS weighted_mood"
            ),
        )
    )
