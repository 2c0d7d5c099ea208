"""Topic rank history. Each crawler's board snapshots are ordered by fetch time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.functions.clock import SECONDS_PER_HOUR, add_seconds
from trendmood.operators.ordered import with_row_number, with_preceding_max
from trendmood.operators.pages import with_organic_topics, ranked_topics


def _explode_board_topics(boards: DataFrame) -> DataFrame:
    """Return one row per board topic, with its ``rank`` and the board's ``age`` (1 for the crawler's latest).

    Boards without topics, such as login pages, are skipped so they leave no gaps in the sequence.
    """
    non_empty = with_organic_topics(boards).filter("size(topics) > 0")
    non_empty = non_empty.select(
        "crawler_id", "snapshot_id", "fetched_at", F.col("topics.title").alias("titles")
    )
    numbered = with_row_number(
        non_empty, "age", [F.desc("fetched_at"), F.desc("snapshot_id")], ["crawler_id"]
    )
    exploded = numbered.selectExpr(
        "* EXCEPT (titles)", "posexplode(titles) AS (place, title)"
    )
    return exploded.selectExpr("* EXCEPT (place)", "place + 1 AS rank")


def compute_rank_changes(boards: DataFrame) -> DataFrame:
    """Compare each parsed board with its crawler's previous one and return the rank change of every title on either."""
    listings = _explode_board_topics(boards)
    next_snapshots = listings.filter("rank = 1").selectExpr(
        "crawler_id", "age + 1 AS age", "snapshot_id"
    )
    previous = listings.drop("snapshot_id").join(next_snapshots, ["crawler_id", "age"])
    movement = """CASE WHEN previous_rank IS NULL THEN 'new' WHEN current_rank IS NULL THEN 'dropped'
                       WHEN current_rank < previous_rank THEN 'up' WHEN current_rank > previous_rank THEN 'down'
                       ELSE 'same' END"""
    return (
        listings.selectExpr("snapshot_id", "title", "rank AS current_rank")
        .unionByName(
            previous.selectExpr("snapshot_id", "title", "rank AS previous_rank"),
            allowMissingColumns=True,
        )
        .groupBy("snapshot_id", "title")
        .agg(
            F.min("current_rank").alias("current_rank"),
            F.min("previous_rank").alias("previous_rank"),
        )
        .withColumn("movement", F.expr(movement))
    )


def compute_board_streaks(boards: DataFrame) -> DataFrame:
    """Return one row per streak of a crawler's consecutive boards that list a title.

    A streak is open if it includes the crawler's latest board.
    """
    appearances = (
        _explode_board_topics(boards)
        .groupBy("crawler_id", "title", "age", "snapshot_id", "fetched_at")
        .agg(F.min("rank").alias("rank"))
    )
    # Gaps and islands: the board's age minus the title's row number is constant within a streak.
    numbered = with_row_number(
        appearances, "sighting", ["age"], ["crawler_id", "title"]
    )
    return (
        numbered.groupBy("crawler_id", "title", F.expr("age - sighting AS stay"))
        .agg(
            F.max_by("snapshot_id", "age").alias("first_snapshot_id"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("n_boards"),
            F.min("rank").alias("best_rank"),
            (F.min("age") == 1).alias("is_open"),
        )
        .drop("stay")
    )


def with_last_rank(
    scores: DataFrame, boards: DataFrame, max_age_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Add to each score its title's latest ``organic_rank`` on any board, or 0 if none is within ``max_age_seconds``.

    This is an as-of join. Listings and scores are unioned and the latest listing is forward-filled in time order,
    which avoids a many-to-many join on popular titles.
    """
    listings = ranked_topics(boards).selectExpr(
        "title",
        "fetched_at AS record_ts",
        "struct(fetched_at, snapshot_id, -organic_rank AS merit) AS listing",
    )
    events = scores.select("title", "record_ts", "record_id", "score").unionByName(
        listings, allowMissingColumns=True
    )
    # Listings have a null score, so they sort before scores with the same timestamp.
    filled = with_preceding_max(
        events,
        "latest",
        F.col("listing"),
        ["record_ts", "score", "record_id"],
        ["title"],
    )
    is_recent = F.col("record_ts") <= add_seconds("latest.fetched_at", max_age_seconds)
    return filled.filter("score IS NOT NULL").select(
        "title",
        "record_ts",
        "score",
        F.when(is_recent, -F.col("latest.merit")).otherwise(0).alias("organic_rank"),
    )


def sentiment_by_rank(ranked_scores: DataFrame) -> DataFrame:
    """Return the score count, distinct title count and mean score for each ``organic_rank``."""
    return ranked_scores.groupBy("organic_rank").agg(
        F.count("*").alias("n"),
        F.count_distinct("title").alias("n_titles"),
        F.avg("score").alias("avg_score"),
    )
