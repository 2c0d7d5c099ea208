"""Tests for skew-handling utilities and the physical plans of the main queries."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import LOW_LIMIT_CONF, assert_same_rows, settings
from trendmood.operators import lookup, ordered
from trendmood.operators.bloom import BloomFilter
from trendmood.operators.components import connected_components
from trendmood.operators.hashtags import (
    group_hashtags_into_stories,
    hashtag_cooccurrence,
)
from trendmood.operators.lookup import Lookup
from trendmood.operators.messages import decode_valid_scores
from trendmood.operators.naive_bayes import look_up_terms, score_sentiment
from trendmood.operators.ordered import (
    with_row_number,
    with_preceding_max,
    top_k_per_group,
)
from trendmood.operators.pages import (
    parse_boards,
    parse_searches,
    posts_by_topic,
    ranked_topics,
)
from trendmood.operators.posts import mean_over_sentences
from trendmood.operators.segmenter import Segmenter
from trendmood.operators.skew import row_bytes, salted_join
from trendmood.operators.windows import latest_window, window_sums
from trendmood.settings import BROADCAST_BYTES, GROUP_ROWS
from trendmood.workspace import materialize


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100) AS key", "hash(id) AS value"
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_row_number_splits_hot_key_across_partitions(spark, skewed):
    with settings(spark, {**LOW_LIMIT_CONF, "spark.sql.shuffle.partitions": "12"}):
        rows = (
            with_row_number(skewed, "number", ["id"], ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    hot_key_rows = sorted(row for row in rows if row.key == 0)
    assert [row.number for row in hot_key_rows] == list(range(1, len(hot_key_rows) + 1))
    assert len({row.task for row in hot_key_rows}) > 2


def test_row_number_rematerializes_only_large_groups(spark, skewed, monkeypatch):
    expected_df = with_row_number(skewed, "number", ["id"], ["key"])
    materialized = []
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    with settings(spark, {**LOW_LIMIT_CONF, GROUP_ROWS: "100"}):
        assert_same_rows(
            with_row_number(skewed, "number", ["id"], ["key"]), expected_df
        )
    assert [df.count() for df in materialized] == [
        3000,
        1,
        skewed.filter("key = 0").count(),
    ]


@pytest.mark.parametrize("limit, most_strays", [(64, 19_000), (16_000, 400)])
def test_bloom_filter_fits_size_limit_without_false_negatives(
    spark, limit, most_strays
):
    df = spark.range(20_000).selectExpr("id", "concat('w', id) AS word")
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        bloom = BloomFilter.of(df.filter("id < 1000"), "word")
        assert BloomFilter.of(df.filter("id < 0"), "word").sift(df).isEmpty()
    filtered_df = bloom.sift(df)
    assert (
        bloom.blocks.agg(F.sum(row_bytes(bloom.blocks))).first()[0] <= limit
        and count_shuffles(get_physical_plan(filtered_df)) == 0
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000
        and filtered_df.filter("id >= 1000").count() <= most_strays
    )


@pytest.mark.parametrize(
    "lengths", [(1,), (1, 2, 3, 6)], ids=["only characters", "longer words"]
)
def test_segmentation_is_unchanged_when_lexicon_exceeds_broadcast_limit(spark, lengths):
    rng = random.Random(4)

    def make_random_word(length: int) -> str:
        return "".join(rng.choices("天气不好下雨今明很大小风云雪冷热", k=length))

    entries = [
        (make_random_word(rng.choice(lengths)), rng.randint(1, 50)) for _ in range(150)
    ]
    texts = [
        "".join(
            rng.choice(entries)[0] + make_random_word(rng.randint(0, 2))
            for _ in range(8)
        )
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        list(enumerate([*texts, texts[0], None, "", "a 天"])), "id int, text string"
    )
    segmenter = Segmenter(spark.createDataFrame(entries, "word string, freq bigint"))
    expected = segmenter.space(df, "text").collect()
    with settings(spark, {BROADCAST_BYTES: "8000"}):
        assert_same_rows(segmenter.space(df, "text"), expected)


def test_preceding_max_carries_across_partitions(spark, skewed):
    with settings(spark, LOW_LIMIT_CONF):
        rows = sorted(
            with_preceding_max(skewed, "before", F.col("value"), ["id"]).collect()
        )
    assert [row.before for row in rows] == [
        None,
        *itertools.accumulate((row.value for row in rows[:-1]), max),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_broadcasts_only_hot_keys_within_size_limit(spark, skewed, how):
    lookup_df = skewed.filter("key < 90").groupBy("key").count()
    df = skewed.withColumn("key", F.expr("nullif(key, 7)"))
    with settings(spark, {BROADCAST_BYTES: "1000"}):
        key_lookup = Lookup.measure(lookup_df, ["key"], "count")
        n_bytes, min_key = (
            lookup_df.filter(key_lookup.is_common())
            .agg(F.sum(row_bytes(lookup_df)), F.min("key"))
            .first()
        )
        assert not key_lookup.fits() and n_bytes <= 1000 and min_key == 0
        assert_same_rows(key_lookup.attach(df, how), df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    left_df = skewed.withColumn("key", F.expr("if(id % 3 = 1, NULL, key)"))
    right_df = spark.range(100).selectExpr("id % 50 AS key", "id AS other")
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_out_of_vocabulary_terms_do_not_skew_large_model_join(
    spark, odd_inputs, monkeypatch
):
    unique_word_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    posts_df = spark.range(3000).selectExpr(
        "id AS post_id", f"concat('the trending ', {unique_word_expr}, ' 下雨') AS text"
    )
    model, materialized = odd_inputs.model, []
    expected = score_sentiment(posts_df, model).collect()
    monkeypatch.setattr(
        lookup,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    with settings(
        spark,
        {**LOW_LIMIT_CONF, BROADCAST_BYTES: "1", "spark.sql.shuffle.partitions": "12"},
    ):
        joined_df = look_up_terms(
            model.preprocessing.terms(posts_df), model.log_ratios, model.preprocessing
        )
        partition_sizes = (
            joined_df.filter("term IS NOT NULL")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        assert_same_rows(score_sentiment(posts_df, model), expected)
    assert (
        sum(size for _, size in partition_sizes) == 9000
        and max(size for _, size in partition_sizes) < 9000 / 4
    )
    assert {df.count() for df in materialized} == {
        3000
    }, "nothing is stored with more than a row per post"


@pytest.mark.parametrize(
    "n_rows, key", [(4000, "id"), (12_000, "id"), (12_000, "if(id % 8 = 0, -1, id)")]
)
def test_large_lookup_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, n_rows, key
):
    df = spark.range(n_rows).selectExpr("id", f"{key} AS key")
    lookup_df = spark.range(0, n_rows, 2).selectExpr("id AS key", "1 AS n")
    monkeypatch.setattr(lookup, "TASK_ROWS", 500, raising=False)
    with settings(
        spark, {BROADCAST_BYTES: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = Lookup.measure(lookup_df, ["key"], "n").attach(df, "left")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < 1250


def test_story_grouping_avoids_pair_explosion_for_near_duplicate_posts_with_many_hashtags(
    spark,
):
    texts = [
        ("".join(f"#t{n:05}#" for n in range(start, start + 20_000)),)
        for start in (0, 1)
    ]
    stories_df = (
        group_hashtags_into_stories(spark.createDataFrame(texts, "text string"))
        .drop("hashtag")
        .distinct()
    )
    assert_same_rows(
        stories_df, [("t00000", 1, 1), ("t00001", 19_999, 2), ("t20000", 1, 1)]
    )


def test_connected_components_handles_long_chain_and_hub(spark):
    chain = [f"c{n:03}" for n in range(200)]
    random.Random(0).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"h{n:03}") for n in range(100)),
        ("x", "x"),
        ("z", "y"),
        ("y", "z"),
    ]
    with settings(spark, {GROUP_ROWS: "2"}):
        components_df = connected_components(
            spark.createDataFrame(edges, "one string, other string")
        )
    roots = {"c": "c000", "h": "h000", "x": "x", "y": "y", "z": "y"}
    assert_same_rows(
        components_df,
        {
            (node, roots[node[0]])
            for edge in edges
            for node in edge
            if node != roots[node[0]]
        },
    )


def test_cooccurrence_avoids_pair_explosion_for_post_with_every_hashtag(spark):
    hashtag_pairs = [f"#a{n}##b{n}#" for n in range(25_000)]
    posts_df = spark.createDataFrame(
        [(text,) for text in [*hashtag_pairs, "".join(hashtag_pairs)]], "text string"
    )
    assert_same_rows(
        hashtag_cooccurrence(posts_df),
        [(f"a{n}", f"b{n}", 2, 1.0) for n in range(25_000)],
    )


def test_sentence_explode_does_not_duplicate_post_text(odd_inputs):
    plan = get_physical_plan(
        mean_over_sentences(odd_inputs.table("posts"), odd_inputs.model)
    )
    passthrough_cols = re.search(r"\[([^]]*)\], true, \[sentence_no", plan)[1]
    assert re.findall(r"(\w+)#", passthrough_cols) == ["post_id", "is_readable"]


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        r"(?s)Exchange.*WindowGroupLimit.*Partial",
        get_physical_plan(top_k_per_group(skewed, 3, ["key"], ["id"])),
    )


def test_scoring_segments_once_and_shuffles_once(odd_inputs):
    plan = get_physical_plan(
        score_sentiment(
            odd_inputs.table("posts").select("post_id", "text"), odd_inputs.model
        )
    )
    assert (
        plan.count("EvalPython"),
        plan.count("BroadcastHashJoin"),
        count_shuffles(plan),
    ) == (1, 1, 1)
    assert "ReadSchema: struct<post_id:bigint,text:string>" in plan


def test_counting_terms_and_ranking_boards_need_no_shuffle(odd_inputs):
    term_counts_df = odd_inputs.preprocessing.term_counts(odd_inputs.table("posts"))
    for plan in get_physical_plan(term_counts_df), get_physical_plan(
        ranked_topics(parse_boards(odd_inputs.table("board_pages")))
    ):
        assert (plan.count("EvalPython"), count_shuffles(plan)) == (1, 0)


def test_posts_by_topic_parses_and_shuffles_each_join_side_once(spark, odd_inputs):
    boards_df = parse_boards(odd_inputs.table("board_pages"))
    searches_df = parse_searches(odd_inputs.table("search_pages"))
    with settings(spark, LOW_LIMIT_CONF):
        plan = get_physical_plan(posts_by_topic(boards_df, searches_df))
    assert (plan.count("EvalPython"), count_shuffles(plan)) == (2, 2)


def test_score_records_are_decoded_once_in_jvm(odd_inputs):
    plan = get_physical_plan(
        window_sums(decode_valid_scores(odd_inputs.table("score_records")))
    )
    assert (
        plan.count("EvalPython"),
        plan.count('{"values":['),
        count_shuffles(plan),
    ) == (0, 2, 1)


def test_latest_window_pushes_down_time_range_filter(odd_inputs):
    plan = get_physical_plan(
        latest_window(
            decode_valid_scores(odd_inputs.table("score_records")), clock=1_710_000_000
        )
    )
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(record_ts", plan)
