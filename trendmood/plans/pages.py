"""Queries over the stored board and search pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.functions.clock import format_utc
from trendmood.jobs.pages import load_boards, load_searches, score_stored_pages
from trendmood.operators import board_history, board_sentiment, pages
from trendmood.plans.inputs import QueryInputs


def extract_hot_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, heat and link of every entry on the stored boards, in page order."""
    inputs = QueryInputs(spark, data_dir)
    return pages.board_entries(load_boards(inputs.table("board_pages"), inputs.output))


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every post card from the stored search pages, using its full text or falling back to its preview."""
    inputs = QueryInputs(spark, data_dir)
    return pages.post_cards(load_searches(inputs.table("search_pages"), inputs.output))


def rank_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each board's topics consecutively from 1, excluding ads, and include each topic's search URL."""
    inputs = QueryInputs(spark, data_dir)
    topics = pages.ranked_topics(
        load_boards(inputs.table("board_pages"), inputs.output)
    )
    return topics.select(
        "snapshot_id", "entry_pos", "organic_rank", "title", "heat", "url"
    )


def rank_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each board's topics by page position, excluding the pinned entry. Ads leave gaps in the ranking."""
    topics = pages.drop_pinned(
        pages.ranked_topics(QueryInputs(spark, data_dir).boards())
    )
    return topics.selectExpr("snapshot_id", "entry_pos AS board_rank", "title", "heat")


def topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot's ranked topics to the posts on their most recently fetched search pages."""
    inputs = QueryInputs(spark, data_dir)
    return pages.posts_by_topic(inputs.boards(), inputs.searches()).select(
        "snapshot_id",
        "entry_pos",
        "post_pos",
        "organic_rank",
        "title",
        "page_id",
        "fetched_at",
        "text",
    )


def _scored_posts(inputs: QueryInputs) -> DataFrame:
    board_pages = inputs.table("board_pages")
    search_pages = inputs.table("search_pages")
    return score_stored_pages(
        board_pages, search_pages, inputs.saved_model, inputs.output
    )


def board_post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post on the stored pages and include its topic's board position and heat."""
    return _scored_posts(QueryInputs(spark, data_dir)).select(
        "snapshot_id",
        F.col("entry_pos").alias("board_rank"),
        "post_pos",
        "title",
        "heat",
        format_utc("fetched_at").alias("event_time"),
        "score",
    )


def board_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean post score per trending topic and snapshot, excluding the pinned entry."""
    return board_sentiment.topic_mean_sentiment(
        _scored_posts(QueryInputs(spark, data_dir))
    ).drop("heat")


def heat_weighted_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's overall sentiment as the unweighted and heat-weighted means over its topics."""
    inputs = QueryInputs(spark, data_dir)
    scored_posts = board_sentiment.score_board_posts(
        inputs.boards(), inputs.searches(), inputs.model
    )
    return board_sentiment.board_mean_sentiment(
        board_sentiment.topic_mean_sentiment(scored_posts)
    )


def page_parse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored pages by UTC day and parse outcome to detect login walls and layout changes."""
    inputs = QueryInputs(spark, data_dir)
    return pages.parse_outcomes(inputs.boards(), inputs.searches())


def topic_fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each board snapshot with its stored search pages to show which topic means are missing."""
    inputs = QueryInputs(spark, data_dir)
    return pages.fetch_coverage(inputs.boards(), inputs.searches())


def board_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which topics entered, left, rose, fell or kept their rank between a crawler's consecutive snapshots."""
    return board_history.compute_rank_changes(QueryInputs(spark, data_dir).boards())


def topic_board_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's streaks of consecutive board appearances, with their length and best rank."""
    return board_history.compute_board_streaks(QueryInputs(spark, data_dir).boards())


def sentiment_by_board_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the feed's scores by their topic's latest board rank in the preceding hour, using 0 if unranked."""
    inputs = QueryInputs(spark, data_dir)
    return board_history.sentiment_by_rank(
        board_history.with_last_rank(inputs.scores(), inputs.boards())
    )
