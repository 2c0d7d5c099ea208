"""Compute post- and topic-level sentiment from ``post_id, title, text`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.functions.scores import NEUTRAL_SCORE
from trendmood.functions.text import split_sentences
from trendmood.operators.explanations import top_and_bottom_k
from trendmood.operators.lookup import Lookup
from trendmood.operators.naive_bayes import SentimentModel, score_sentiment
from trendmood.operators.ordered import top_k_per_group
from trendmood.workspace import materialize


def with_topic_and_text(posts: DataFrame) -> DataFrame:
    return posts.filter("title IS NOT NULL AND text IS NOT NULL")


def mean_over_sentences(posts: DataFrame, model: SentimentModel) -> DataFrame:
    """Score each sentence separately and average per post, so scores for long posts do not saturate at 0 or 1.

    Text with no sentences gets a neutral score, and null text gets a null score.
    """
    # Check for null before the explode. Doing both in one select would copy the full text to every sentence row.
    sentences = posts.withColumn("is_readable", F.isnotnull("text")).select(
        "post_id",
        "is_readable",
        F.posexplode_outer(split_sentences("text")).alias("sentence_no", "text"),
    )
    mean = F.when(F.count("sentence_no") > 0, F.avg("score")).when(
        F.max("is_readable"), NEUTRAL_SCORE
    )
    return (
        score_sentiment(sentences, model)
        .groupBy("post_id")
        .agg(
            F.count("sentence_no").cast("int").alias("n_sentences"),
            mean.alias("mean_score"),
        )
    )


def _score_distinct_texts(posts: DataFrame, model: SentimentModel) -> DataFrame:
    """Deduplicate and score each topic's texts, keeping the minimum ``post_id`` and the row count (``sightings``)."""
    deduplicated = (
        with_topic_and_text(posts)
        .groupBy("title", "text")
        .agg(F.min("post_id").alias("post_id"), F.count("*").alias("sightings"))
    )
    return score_sentiment(deduplicated, model)


def means_with_and_without_repeats(
    posts: DataFrame, model: SentimentModel
) -> DataFrame:
    """Compute each topic's mean score with and without duplicate texts."""
    return (
        _score_distinct_texts(posts, model)
        .groupBy("title")
        .agg(
            F.sum("sightings").alias("n_sightings"),
            F.count("*").alias("n_texts"),
            F.expr("sum(score * sightings) / sum(sightings) AS mean_all"),
            F.avg("score").alias("mean_once"),
        )
    )


def top_and_bottom_posts(
    posts: DataFrame, model: SentimentModel, k: int = 3
) -> DataFrame:
    """Return each topic's ``k`` highest- and lowest-scoring distinct texts, breaking ties by lowest ``post_id``."""
    extremes = top_and_bottom_k(
        _score_distinct_texts(posts, model), k, "score", "post_id", group=("title",)
    )
    return extremes.select("title", "side", "place", "post_id", "score")


def sampled_means(
    posts: DataFrame, model: SentimentModel, sample_size: int = 400, seed: int = 0
) -> DataFrame:
    """Estimate each topic's mean score from a uniform sample of ``sample_size`` posts, or all if it has fewer.

    The sample takes the posts with the lowest ID hashes, so it is deterministic and independent of row order.
    """
    posts = with_topic_and_text(posts).select("post_id", "title", "text")
    sizes = Lookup.measure(
        materialize(posts.groupBy("title").agg(F.count("*").alias("n_posts"))),
        ["title"],
        "n_posts",
    )
    normalized_hash = F.xxhash64("post_id", F.lit(seed)) / 2.0**64 + 0.5
    # Only the lowest hashes in a large topic can be sampled, so filter out the rest before sorting.
    # The probability that this threshold leaves fewer than ``sample_size`` posts is below 1e-40.
    candidates = sizes.attach(posts).filter(
        normalized_hash * F.col("n_posts") <= 2 * sample_size + 200
    )
    sample = top_k_per_group(
        candidates, sample_size, ["title"], [normalized_hash, "post_id"]
    ).drop("place")
    return (
        score_sentiment(sample, model)
        .groupBy("title", "n_posts")
        .agg(F.count("*").alias("n_sampled"), F.avg("score").alias("mean_estimate"))
    )
