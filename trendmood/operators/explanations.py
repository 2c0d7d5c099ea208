"""Term-level explanations of sentiment scores.

A term's weight is its log-likelihood ratio of the positive class to the negative class. Its contribution to a post
or topic is its weight times its count in that post or topic. Ties are broken by term in code-point order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.functions.scores import round_for_comparison
from trendmood.operators.naive_bayes import SentimentModel
from trendmood.operators.ordered import top_k_per_group


def top_and_bottom_k(
    df: DataFrame, k: int, value_col: str, tie_breaker: str, group: tuple[str, ...] = ()
) -> DataFrame:
    """Return each group's top and bottom ``k`` rows by ``value_col``, with ``side`` set to positive and negative."""
    sides = F.expr(
        "stack(2, 'positive', -rounded, 'negative', rounded) AS (side, distance)"
    )
    candidates = df.withColumn("rounded", round_for_comparison(value_col)).select(
        "*", sides
    )
    return top_k_per_group(
        candidates, k, [*group, "side"], ["distance", tie_breaker]
    ).drop("rounded", "distance")


def _with_contribution(
    term_counts: DataFrame, count_col: str, model: SentimentModel
) -> DataFrame:
    weighted = (
        model.lookup(weight=model.log_ratio())
        .attach(term_counts)
        .filter("weight IS NOT NULL")
    )
    return weighted.withColumn("contribution", F.col(count_col) * F.col("weight"))


def top_weighted_terms(model: SentimentModel, k: int = 50) -> DataFrame:
    """Return the ``k`` highest-weighted and ``k`` lowest-weighted terms."""
    weights = (
        model.vocabulary()
        .select("term", model.log_ratio().alias("weight"))
        .filter("weight IS NOT NULL")
    )
    return top_and_bottom_k(weights, k, "weight", "term").select(
        "side", "place", "term", "weight"
    )


def top_post_terms(posts: DataFrame, model: SentimentModel, k: int = 3) -> DataFrame:
    """Return each post's top ``k`` terms by absolute contribution, given rows of ``post_id, text``."""
    contributions = _with_contribution(
        model.preprocessing.term_counts(posts), "tf", model
    )
    top_terms = top_k_per_group(
        contributions,
        k,
        ["post_id"],
        [round_for_comparison(F.abs("contribution")).desc(), "term"],
    )
    return top_terms.select("post_id", "place", "term", "tf", "contribution")


def top_topic_terms(posts: DataFrame, model: SentimentModel, k: int = 5) -> DataFrame:
    """Return each topic's top ``k`` positive and ``k`` negative terms by contribution, given ``title, text`` rows."""
    occurrences = model.preprocessing.terms(posts).select(
        "title", F.explode_outer("terms").alias("term")
    )
    term_counts = occurrences.groupBy("title", "term").agg(F.count("*").alias("n"))
    contributions = (
        _with_contribution(term_counts, "n", model)
        .filter("contribution != 0")
        .withColumn("side", F.expr("if(contribution > 0, 'positive', 'negative')"))
    )
    top_terms = top_k_per_group(
        contributions,
        k,
        ["title", "side"],
        [round_for_comparison(F.abs("contribution")).desc(), "term"],
    )
    return top_terms.select("title", "side", "place", "term", "n", "contribution")
