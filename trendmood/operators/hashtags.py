"""Hashtag sentiment, co-occurrence and clustering into stories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.text import extract_hashtags
from trendmood.operators.columns import with_column_once
from trendmood.operators.components import connected_components
from trendmood.operators.lookup import Lookup
from trendmood.operators.naive_bayes import SentimentModel, score_sentiment
from trendmood.operators.skew import salted_join
from trendmood.workspace import materialize

# A post's tag set is large if it has more hashtags than this. Also the block size for pair generation.
LARGE_SET_THRESHOLD = 64

_PAIR_KEY = ["hashtag_a", "hashtag_b"]


def sentiment_by_hashtag(posts: DataFrame, model: SentimentModel) -> DataFrame:
    """Return each hashtag's post count, distinct title count and mean score, given rows of ``post_id, title, text``."""
    tagged = with_column_once(posts, "tags", extract_hashtags("text")).filter(
        "size(tags) > 0"
    )
    # Score without the tags column, which would otherwise be duplicated for every term in the post.
    scores = score_sentiment(tagged.select("post_id", "text"), model)
    return (
        tagged.drop("text")
        .join(scores, "post_id")
        .select(F.explode("tags").alias("hashtag"), "title", "score")
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("title").alias("n_titles"),
            F.avg("score").alias("avg_score"),
        )
    )


def _explode_tag_sets(posts: DataFrame) -> DataFrame:
    """Return one row per hashtag in each distinct tag set: ``set_id, set_size, set_posts, hashtag``."""
    tag_sets = posts.groupBy(extract_hashtags("text").alias("tags")).agg(
        F.count("*").alias("set_posts")
    )
    keyed_sets = tag_sets.selectExpr(
        "*",
        "unhex(sha2(array_join(tags, '#'), 256)) AS set_id",
        "size(tags) AS set_size",
    )
    members = keyed_sets.selectExpr(
        "set_id", "set_size", "set_posts", "explode_outer(tags) AS hashtag"
    )
    return materialize(members.filter("hashtag IS NOT NULL"))


def _is_rare_large_set(min_posts: int) -> Column:
    """Return a predicate for members of large tag sets with too few posts to make their pairs frequent on their own."""
    return (F.col("set_size") > LARGE_SET_THRESHOLD) & (F.col("set_posts") < min_posts)


def _tag_counts(members: DataFrame, min_posts: int) -> Lookup:
    """Count each hashtag's posts, both overall and within rare large sets."""
    counts = members.groupBy("hashtag").agg(
        F.sum("set_posts").alias("tag_posts"),
        F.sum(
            F.when(_is_rare_large_set(min_posts), F.col("set_posts")).otherwise(0)
        ).alias("crowded_posts"),
    )
    return Lookup.measure(materialize(counts), ["hashtag"], "tag_posts")


def _count_pairs(members: DataFrame) -> DataFrame:
    """Count the posts in which each pair of members co-occurs. Large sets are split into blocks for parallelism."""
    blocks = (
        members.groupBy("set_id", "set_posts")
        .agg(F.sort_array(F.collect_list("hashtag")).alias("tags"))
        .selectExpr(
            "*", f"explode(sequence(1, size(tags), {LARGE_SET_THRESHOLD})) AS first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, size(tags), {LARGE_SET_THRESHOLD})) AS second",
        )
        .selectExpr(
            "set_posts",
            f"slice(tags, first, {LARGE_SET_THRESHOLD}) AS earlier",
            f"slice(tags, second, {LARGE_SET_THRESHOLD}) AS later",
        )
        .hint("rebalance")
    )
    return (
        blocks.withColumn("hashtag_a", F.explode("earlier"))
        .withColumn("hashtag_b", F.explode("later"))
        .filter("hashtag_a < hashtag_b")
        .groupBy(_PAIR_KEY)
        .agg(F.sum("set_posts").alias("n_posts"))
    )


def _frequent_pairs(members: DataFrame, counts: Lookup, min_posts: int) -> DataFrame:
    """Return the hashtag pairs that co-occur in at least ``min_posts`` posts, with exact counts.

    Pairs are generated once per distinct tag set and posts are never self-joined, so popular hashtags add no cost.
    Rare large sets are not fully expanded: hashtags that cannot reach ``min_posts`` from such sets alone are pruned
    from them, and only joined back to complete the counts of candidate pairs generated by other posts.
    """
    is_prunable = _is_rare_large_set(min_posts) & (F.col("crowded_posts") < min_posts)
    with_counts = counts.attach(members.filter("set_size > 1"))
    pairs = _count_pairs(with_counts.filter(~is_prunable))
    pruned = with_counts.filter(is_prunable)
    if not pruned.isEmpty():
        pairs = materialize(pairs)
        large_set_members = members.filter(_is_rare_large_set(min_posts)).selectExpr(
            "set_id", "hashtag AS partner"
        )
        directed_pairs = pairs.selectExpr(
            *_PAIR_KEY,
            "stack(2, hashtag_a, hashtag_b, hashtag_b, hashtag_a) AS (hashtag, partner)",
        )
        pruned_cooccurrences = (
            salted_join(directed_pairs, pruned, ["hashtag"])
            .join(large_set_members, ["set_id", "partner"], "left_semi")
            .select(*_PAIR_KEY, "set_id", "set_posts")
            .distinct()
        )
        pairs = (
            pairs.union(pruned_cooccurrences.drop("set_id"))
            .groupBy(_PAIR_KEY)
            .agg(F.sum("n_posts").alias("n_posts"))
        )
    return pairs.filter(F.col("n_posts") >= min_posts)


def hashtag_cooccurrence(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return hashtag pairs that share at least ``min_posts`` posts, with the Jaccard similarity of their post sets."""
    members = _explode_tag_sets(posts)
    counts = _tag_counts(members, min_posts)
    pairs = _frequent_pairs(members, counts, min_posts)
    for side in "ab":
        renames = {"hashtag": f"hashtag_{side}", "tag_posts": f"posts_{side}"}
        pairs = counts.renamed(renames).attach(pairs).drop("crowded_posts")
    return pairs.selectExpr(
        *_PAIR_KEY, "n_posts", "n_posts / (posts_a + posts_b - n_posts) AS jaccard"
    )


def _group_equivalent_tags(members: DataFrame, min_posts: int) -> DataFrame:
    """Map each hashtag to its representative (``first``), the smallest hashtag that occurs in exactly the same posts.

    Hashtags in fewer than ``min_posts`` of the given posts are dropped, as they cannot form a frequent pair.
    """
    fingerprints = members.groupBy("hashtag").agg(
        F.sum("set_posts").alias("twin_posts"),
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "set_id")).alias(f"sets_{seed}")
            for seed in range(2)
        ),
    )
    fingerprints = materialize(fingerprints.filter(F.col("twin_posts") >= min_posts))
    join_keys = ["sets_0", "sets_1"]
    representatives = fingerprints.groupBy(join_keys).agg(
        F.min("hashtag").alias("first")
    )
    return materialize(
        salted_join(fingerprints, representatives, join_keys).drop(*join_keys)
    )


def group_hashtags_into_stories(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Assign each hashtag to a ``story``, its connected component in the :func:`hashtag_cooccurrence` graph.

    A story is named after its smallest hashtag. ``story_size`` counts its hashtags and ``story_posts`` counts the
    posts that contain any of them.
    """
    members = _explode_tag_sets(posts)
    counts = _tag_counts(members, min_posts)
    # A frequent tag set is already connected, so emit one edge per member instead of generating all pairs.
    is_frequent = F.col("set_posts") >= min_posts
    star_edges = (
        members.filter(is_frequent & (F.col("set_size") > 1))
        .groupBy("set_id")
        .agg(F.min("hashtag").alias("hub"), F.collect_list("hashtag").alias("tags"))
        .select("hub", F.explode("tags"))
    )
    # Likewise, hashtags that always co-occur need one edge each, and only their representative is paired.
    infrequent_members = members.filter(~is_frequent & (F.col("set_size") > 1))
    equivalent_tags = _group_equivalent_tags(infrequent_members, min_posts)
    representatives = Lookup.measure(
        equivalent_tags.filter("hashtag = first").drop("first"),
        ["hashtag"],
        "twin_posts",
    )
    pairs = _frequent_pairs(
        representatives.attach(infrequent_members), counts, min_posts
    ).drop("n_posts")
    edges = star_edges.union(equivalent_tags.select("first", "hashtag")).union(pairs)
    roots = connected_components(edges.hint("rebalance")).withColumnRenamed(
        "node", "hashtag"
    )

    tag_stories = materialize(
        counts.table.join(roots, "hashtag", "left").selectExpr(
            "hashtag", "tag_posts", "nvl(root, hashtag) AS story"
        )
    )
    story_lookup = Lookup.measure(tag_stories, ["hashtag"], "tag_posts")
    posts_by_story = (
        story_lookup.attach(members).select("story", "set_id", "set_posts").distinct()
    )
    totals = (
        tag_stories.unionByName(posts_by_story, allowMissingColumns=True)
        .groupBy("story")
        .agg(
            F.count("hashtag").alias("story_size"),
            F.sum("set_posts").alias("story_posts"),
        )
    )
    with_totals = Lookup.measure(materialize(totals), ["story"], "story_size").attach(
        tag_stories
    )
    return with_totals.select("hashtag", "story", "story_size", "story_posts")
