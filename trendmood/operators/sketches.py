"""Daily summaries in bounded memory, built on Spark's mergeable sketches."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmood.functions.clock import utc_day
from trendmood.operators.posts import with_topic_and_text
from trendmood.operators.preprocessing import Preprocessing

TEXT_SKETCH_SCHEMA = "title string, utc_day date, n_sightings bigint, sketch binary"

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14


def score_quantiles(scores: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return the exact score count and the approximate 10th, 50th and 90th percentiles per UTC day and title."""
    quantiles = F.percentile_approx("score", [0.1, 0.5, 0.9], math.ceil(1 / rank_error))
    return (
        scores.groupBy(utc_day("record_ts").alias("utc_day"), "title")
        .agg(F.count("*").alias("n"), quantiles.alias("q"))
        .selectExpr(
            "utc_day", "title", "n", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )


def text_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the texts for each title and UTC day."""
    # Hash the texts first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("text"), _REGISTER_BITS)
    return (
        with_topic_and_text(posts)
        .groupBy("title", utc_day("seen_at").alias("utc_day"))
        .agg(F.count("*").alias("n_sightings"), sketch.alias("sketch"))
    )


def merge_text_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from separate loads into one per title and day."""
    return sketches.groupBy("title", "utc_day").agg(
        F.sum("n_sightings").alias("n_sightings"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def distinct_text_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct text counts from one sketch per title and day."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("title").orderBy("utc_day")
    )
    return sketches.withColumns(
        {
            "distinct_today": F.hll_sketch_estimate("sketch"),
            "distinct_so_far": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")


def frequent_terms(
    posts: DataFrame, preprocessing: Preprocessing, min_share: float = 0.002
) -> DataFrame:
    """Return each UTC day's heavy hitters: all terms with at least ``min_share`` of occurrences, none below half that.

    The frequent-items sketch's error is under a fifth of ``min_share``, so a threshold of three quarters of
    ``min_share`` satisfies both guarantees.
    """
    dated_texts = posts.select(utc_day("seen_at").alias("utc_day"), "text")
    occurrences = preprocessing.terms(dated_texts).select(
        "utc_day", F.explode_outer("terms").alias("term")
    )
    top_terms = F.expr(
        f"approx_top_k(term, {math.ceil(2 / min_share)}, {math.ceil(15 / min_share)})"
    )
    return (
        preprocessing.remove_stopwords(occurrences.filter("term IS NOT NULL"))
        .groupBy("utc_day")
        .agg(top_terms.alias("top"), F.count("*").alias("day_total"))
        .selectExpr("utc_day", "inline(top) AS (term, n_estimate)", "day_total")
        .filter(F.col("n_estimate") >= 0.75 * min_share * F.col("day_total"))
    )
