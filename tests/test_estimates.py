"""Tests that compare approximate queries with exact results or held-out ground truth."""

import math
import random
from collections import Counter

import pytest

from tests.brute_force import feed as exact_feed
from tests.brute_force.model import compute_logistic_scores, score
from tests.brute_force.posts import group_posts_by_title
from tests.brute_force.tables import Tables, group_by, mean, to_utc_datetime
from tests.helpers import collect_rows, settings
from tests.odd_tables import (
    micros_at,
    make_message,
    generate_edge_case_tables,
    write_tables,
)
from trendmood.plans import feed, model, posts
from trendmood.settings import BROADCAST_BYTES


def digits_to_letters(number: int) -> str:
    return "".join("abcdefghij"[int(digit)] for digit in str(number))


@pytest.fixture(scope="module")
def hot(tmp_path_factory) -> Tables:
    """Return the edge-case tables plus one synthetic topic large enough to incur sketching and sampling error."""
    rng = random.Random(1)
    tables = generate_edge_case_tables()
    for n in range(30_000):
        words = [
            "好" if n < 15_000 else "坏",
            digits_to_letters(int(rng.paretovariate(0.5))),
            digits_to_letters(rng.randrange(9_000)),
        ]
        tables["posts"].append((1000 + n, "hot", micros_at(n * 5), " ".join(words)))
        tables["score_records"].append(
            (
                1000 + n,
                None,
                make_message("hot", rng.random() ** 3),
                micros_at(n * 5),
                micros_at(n * 5),
            )
        )
    return Tables(write_tables(tmp_path_factory.mktemp("hot"), tables))


def test_quantiles_are_observed_scores_within_rank_tolerance(spark, hot):
    exact = group_by(
        exact_feed.scores(hot),
        lambda row: (to_utc_datetime(row.record_ts).date(), row.title),
        lambda row: row.score,
    )
    rows = collect_rows(feed.approx_score_quantiles(spark, hot.folder))
    assert Counter({(row.utc_day, row.title): row.n for row in rows}) == {
        key: len(exact[key]) for key in exact
    }
    for row in rows:
        ranked = list(enumerate(sorted(exact[row.utc_day, row.title]), start=1))
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in [
                value
                for rank, value in ranked
                if abs(rank - quantile * row.n) <= 0.01 * row.n + 1
            ]


def test_approx_distinct_counts_are_within_five_percent(spark, hot):
    exact = group_posts_by_title(hot)
    rows = collect_rows(posts.approx_distinct_posts(spark, hot.folder))
    assert sum(row.n_sightings for row in rows) == sum(map(len, exact.values()))
    for row in rows:
        daily_texts = {
            post.text
            for post in exact[row.title]
            if to_utc_datetime(post.seen_at).date() == row.utc_day
        }
        cumulative_texts = {
            post.text
            for post in exact[row.title]
            if to_utc_datetime(post.seen_at).date() <= row.utc_day
        }
        assert (row.distinct_today, row.distinct_so_far) == pytest.approx(
            (len(daily_texts), len(cumulative_texts)), rel=0.05
        )


def test_sampled_means_are_within_tolerance_and_independent_of_row_order(
    spark, hot, tmp_path
):
    rows = {
        row.title: row
        for row in collect_rows(posts.sampled_topic_sentiment(spark, hot.folder))
    }
    assert rows.keys() == group_posts_by_title(hot).keys()
    for title, group in group_posts_by_title(hot).items():
        assert (rows[title].n_posts, rows[title].n_sampled) == (
            len(group),
            min(len(group), 400),
        )
        exact_mean = mean(score(hot, post.text) for post in group)
        assert rows[title].mean_estimate == pytest.approx(
            exact_mean, abs=0.05 if len(group) > 400 else 1e-9
        )

    reordered_dir = write_tables(
        tmp_path, {**generate_edge_case_tables(), "posts": hot["posts"][::-1]}
    )
    for row in collect_rows(posts.sampled_topic_sentiment(spark, reordered_dir)):
        assert row.mean_estimate == pytest.approx(
            rows[row.title].mean_estimate, abs=1e-12
        )


def compute_logistic_errors(spark, data_dir: str) -> list[float]:
    exact_scores = compute_logistic_scores(Tables(data_dir))
    rows = collect_rows(model.logistic_sentiment_model(spark, data_dir))
    assert sorted(row.line_id for row in rows) == sorted(exact_scores)
    return [abs(row.score - exact_scores[row.line_id]) for row in rows]


def test_logistic_scores_match_exact_solution(spark, odd_dir):
    assert max(compute_logistic_errors(spark, odd_dir)) < 1e-3


def test_logistic_weights_exceeding_broadcast_limit_are_fitted(spark, tmp_path):
    rng = random.Random(2)
    labels = [rng.randint(0, 1) for _ in range(6000)]
    sentiment_words = [
        rng.choice([["bad", "good"][label], "good", "bad"]) for label in labels
    ]
    lines = [
        (n, f"0,{label},{word} {digits_to_letters(n)}")
        for n, (label, word) in enumerate(zip(labels, sentiment_words))
    ]
    # This test line's only features are terms that occur once in the training data.
    rare_terms = " ".join(digits_to_letters(n) for n in range(400) if labels[n])
    tables = {
        **generate_edge_case_tables(),
        "train_lines": lines,
        "test_lines": [*lines[:50], (-1, f"0,1,{rare_terms}")],
    }
    data_dir = write_tables(tmp_path, tables)
    assert compute_logistic_scores(Tables(data_dir))[-1] > 0.75
    with settings(spark, {BROADCAST_BYTES: "20000"}):
        assert max(compute_logistic_errors(spark, data_dir)) < 5e-3


def test_broadcast_limit_does_not_change_logistic_solution(spark, sample_dir):
    with settings(spark, {BROADCAST_BYTES: "100000"}):
        assert max(compute_logistic_errors(spark, sample_dir)) < 5e-3


def test_themes_recover_ground_truth_vocabularies(spark, tmp_path):
    rng = random.Random(4)
    common_words = [f"x{digits_to_letters(n)}" for n in range(60)]
    synthetic_posts = [
        (
            f"{theme}{topic}",
            " ".join(
                rng.choices(common_words, k=6)
                + [theme + digits_to_letters(rng.randrange(25)) for _ in range(4)]
            ),
        )
        for theme in ("sport", "food", "film")
        for topic in range(12)
        for _ in range(15)
    ]
    synthetic_posts += [("wordless", "123"), ("unreadable", None), (None, "好")]
    rows = [
        (n, title, micros_at(0), text)
        for n, (title, text) in enumerate(synthetic_posts)
    ]
    data_dir = write_tables(tmp_path, {**generate_edge_case_tables(), "posts": rows})

    themes = group_by(
        collect_rows(posts.discover_topic_themes(spark, data_dir)),
        lambda row: row.theme,
    )
    assert [row.title for row in themes.pop(-1)] == ["wordless"]
    assert sorted(themes) == [0, 1, 2]
    for members in themes.values():
        (theme_name,) = {row.title.rstrip("0123456789") for row in members}
        assert (members[0].theme_titles, members[0].theme_posts) == (12, 180)
        assert [term.startswith(theme_name) for term in members[0].theme_terms] == [
            True
        ] * 8
        assert math.isclose(
            members[0].theme_score, mean(row.avg_score for row in members)
        )


def test_small_theme_is_recovered_among_thousands_of_more_common_keywords(
    spark, tmp_path
):
    rng = random.Random(6)
    theme_sizes = {
        "sport": (60, 2500),
        "food": (60, 2500),
        "film": (60, 2500),
        "chess": (3, 30),
    }
    synthetic_posts = [
        (
            f"{theme}{topic}",
            " ".join(
                theme + digits_to_letters(rng.randrange(n_words)) for _ in range(20)
            ),
        )
        for theme, (n_topics, n_words) in theme_sizes.items()
        for topic in range(n_topics)
        for _ in range(60)
    ]
    rows = [
        (n, title, micros_at(0), text)
        for n, (title, text) in enumerate(synthetic_posts)
    ]
    assignments = collect_rows(
        posts.discover_topic_themes(
            spark,
            write_tables(tmp_path, {**generate_edge_case_tables(), "posts": rows}),
        )
    )
    themes = group_by(assignments, lambda row: row.theme, lambda row: row.title)
    assert -1 not in themes and ["chess0", "chess1", "chess2"] in map(
        sorted, themes.values()
    )
