"""Tests for distributed topic clustering, using synthetic titles and keywords."""

import pytest
from pyspark.ml.clustering import KMeans

from tests.helpers import assert_same_rows
from trendmood.operators import themes
from trendmood.workspace import cached, materialize


@pytest.fixture(scope="module")
def keywords(spark):
    """Return 200 titles with 30 keywords each, drawn from seven overlapping vocabularies."""
    term_expr = "string(id % 200 % 7 * 40 + pmod(hash(id), 120)) AS term"
    return materialize(
        spark.range(6000).selectExpr(
            "string(id % 200) AS title", term_expr, "1D + id % 9 AS surprise"
        )
    )


def test_clustering_parallelism_scales_with_keyword_count(keywords, monkeypatch):
    expected = themes.cluster_topics(keywords, 5)
    partition_counts = []
    monkeypatch.setattr(themes, "_KEYWORDS_PER_TASK", 1600, raising=False)
    monkeypatch.setattr(
        themes,
        "cached",
        lambda df: partition_counts.append(df.rdd.getNumPartitions()) or cached(df),
    )
    assert_same_rows(themes.cluster_topics(keywords, 5), expected)
    assert partition_counts == [4]


def test_clusters_match_single_partition_kmeans(keywords, monkeypatch):
    with cached(themes._keyword_vectors(keywords)) as vectors_df:
        reference_model = KMeans(
            k=15, distanceMeasure="cosine", maxIter=10, seed=0
        ).fit(vectors_df)
        expected = (
            reference_model.transform(vectors_df)
            .select("title", "prediction")
            .collect()
        )
    monkeypatch.setattr(themes, "_KEYWORDS_PER_TASK", 1600)
    with cached(themes._keyword_vectors(keywords)) as vectors_df:
        assert_same_rows(
            themes._assign_clusters(vectors_df, themes._fit_centroids(vectors_df, 15)),
            expected,
        )


@pytest.mark.parametrize("titles, expected", [([], []), (["3"], [("3", 0)])])
def test_clustering_handles_fewer_than_two_titles(keywords, titles, expected):
    assert_same_rows(
        themes.cluster_topics(keywords.filter(keywords.title.isin(titles)), 5), expected
    )
