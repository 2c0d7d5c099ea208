"""Queries that score the archived posts and summarize them by post, topic and hashtag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.scores import NEUTRAL_SCORE, round_for_comparison
from trendmood.jobs import training
from trendmood.jobs.daily import text_sketch_table
from trendmood.jobs.scoring import (
    backfill_messages,
    compute_calibrated_means,
    upsert_post_scores,
)
from trendmood.operators import explanations, hashtags, naive_bayes, posts, sketches
from trendmood.operators.lexicon import uses_of_words
from trendmood.operators.self_training import self_train
from trendmood.operators.themes import sentiment_by_theme
from trendmood.plans.inputs import QueryInputs
from trendmood.sources.feed import MessageSink
from trendmood.sources.models import load_model, save_model
from trendmood.workspace import materialize


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's positive-class probability using the saved model."""
    inputs = QueryInputs(spark, data_dir)
    model = load_model(spark, inputs.saved_model)
    return naive_bayes.score_sentiment(inputs.posts("post_id", "title", "text"), model)


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's class probabilities and flag the predicted class."""
    inputs = QueryInputs(spark, data_dir)
    return naive_bayes.probabilities_by_class(
        inputs.posts("post_id", "text"), inputs.model
    )


def sentence_mean_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's mean sentence score, which unlike the whole-text score does not saturate."""
    inputs = QueryInputs(spark, data_dir)
    return posts.mean_over_sentences(inputs.posts("post_id", "text"), inputs.model)


def pretrained_sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's mean sentence score with a general-purpose pretrained model, for comparison."""
    inputs = QueryInputs(spark, data_dir)
    model = naive_bayes.pretrained_model(
        inputs.table("pretrained_words"), inputs.segmenter
    )
    return posts.mean_over_sentences(inputs.posts("post_id", "text"), model)


def calibrate_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a calibration for the overconfident scores, and return each topic's raw and calibrated means."""
    inputs = QueryInputs(spark, data_dir)
    training.calibrate_model(inputs.table("test_lines"), inputs.saved_model)
    return compute_calibrated_means(inputs.table("posts"), inputs.saved_model)


def retrain_with_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add names and slang to the lexicon, retrain, and return each post's score and the new words it contains."""
    inputs = QueryInputs(spark, data_dir)
    output_paths = f"{inputs.output}/lexicon", f"{inputs.output}/model"
    sources = inputs.table("posts"), inputs.table("train_lines")
    new_words = training.retrain_with_new_words(
        *sources, inputs.preprocessing, *output_paths
    )
    model = load_model(spark, output_paths[1])
    texts = inputs.posts("post_id", "text")
    scores = naive_bayes.score_sentiment(
        texts.withColumn("is_readable", F.isnotnull("text")), model
    )
    return scores.join(
        uses_of_words(texts, new_words, model.preprocessing), "post_id", "left"
    ).selectExpr(
        "post_id", "if(is_readable, nvl(used, array()), NULL) AS new_words", "score"
    )


def explain_post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that contribute most to each post's score, with their contributions."""
    inputs = QueryInputs(spark, data_dir)
    return explanations.top_post_terms(inputs.posts("post_id", "text"), inputs.model)


def topic_driver_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top five positive and top five negative terms by contribution to its sentiment."""
    inputs = QueryInputs(spark, data_dir)
    return explanations.top_topic_terms(
        posts.with_topic_and_text(inputs.posts("title", "text")), inputs.model
    )


def repeat_sighting_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's mean score before and after deduplicating its posts by text."""
    inputs = QueryInputs(spark, data_dir)
    return posts.means_with_and_without_repeats(inputs.table("posts"), inputs.model)


def topic_extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's three most positive and three most negative posts, for display with its score."""
    inputs = QueryInputs(spark, data_dir)
    return posts.top_and_bottom_posts(inputs.table("posts"), inputs.model)


def sampled_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's mean score from a reproducible random sample of up to 400 of its posts."""
    inputs = QueryInputs(spark, data_dir)
    return posts.sampled_means(inputs.table("posts"), inputs.model)


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a sketch of the texts per topic and day, and estimate daily and cumulative distinct counts."""
    inputs = QueryInputs(spark, data_dir)
    sketch_table = text_sketch_table(spark, inputs.output)
    sketch_table.upsert(sketches.text_sketches(inputs.table("posts")), batch_id=0)
    return sketches.distinct_text_estimates(sketch_table.read())


def backfill_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived posts' scores to the feed so that consumers can replay them, and return the messages."""
    inputs = QueryInputs(spark, data_dir)
    sink = MessageSink(f"{inputs.output}/messages")
    backfill_messages(inputs.table("posts"), inputs.saved_model, sink)
    messages = sink.published(
        spark,
        "post_id bigint, record_key binary, record_value binary, record_ts timestamp",
    )
    return messages.withColumns(
        {name: F.col(name).cast("string") for name in ("record_key", "record_value")}
    )


def rescore_after_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the model with the test set, upsert the new post scores, and flag posts whose polarity flips."""
    inputs = QueryInputs(spark, data_dir)
    posts_with_text = inputs.table("posts").filter("text IS NOT NULL")
    old_scores = upsert_post_scores(posts_with_text, inputs.saved_model, inputs.output)
    save_model(
        naive_bayes.update_naive_bayes(inputs.model, inputs.labeled("test_lines")),
        inputs.saved_model,
    )
    new_scores = upsert_post_scores(posts_with_text, inputs.saved_model, inputs.output)

    was_positive, is_positive = (
        (round_for_comparison(name) >= NEUTRAL_SCORE).eqNullSafe(True)
        for name in ("old_score", "new_score")
    )
    return (
        old_scores.selectExpr("post_id", "score AS old_score")
        .join(new_scores.selectExpr("post_id", "score AS new_score"), "post_id")
        .withColumn("flipped", was_positive != is_positive)
    )


def self_trained_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-train the classifier on the unlabeled posts, save it, and return each post's score before and after."""
    inputs = QueryInputs(spark, data_dir)
    documents = materialize(
        inputs.preprocessing.terms(
            inputs.posts("post_id", "text").filter("text IS NOT NULL")
        )
    )
    adapted_model = self_train(inputs.model, documents)
    save_model(adapted_model, inputs.output)
    old_scores = naive_bayes.classify_terms(documents, inputs.model).selectExpr(
        "post_id", "score AS base_score"
    )
    new_scores = naive_bayes.classify_terms(documents, adapted_model).selectExpr(
        "post_id", "score AS adapted_score"
    )
    return old_scores.join(new_scores, "post_id")


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score of every hashtag in the posts, including those that never appear on the board."""
    inputs = QueryInputs(spark, data_dir)
    return hashtags.sentiment_by_hashtag(
        inputs.posts("post_id", "title", "text"), inputs.model
    )


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtag pairs that co-occur in at least two posts, with the overlap between their posts."""
    return hashtags.hashtag_cooccurrence(QueryInputs(spark, data_dir).table("posts"))


def hashtag_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into stories, the connected components of the hashtag co-occurrence graph."""
    return hashtags.group_hashtags_into_stories(
        QueryInputs(spark, data_dir).table("posts")
    )


def discover_topic_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each topic's broad theme from the words in its posts, and include the theme's key terms and sentiment."""
    inputs = QueryInputs(spark, data_dir)
    return sentiment_by_theme(inputs.posts("post_id", "title", "text"), inputs.model)
