"""Tests for embedding deduplication and exact vector search against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import LOW_LIMIT_CONF, assert_same_rows, settings
from tests.llm import brute_force
from tests.llm.samples import (
    EMBEDDINGS_SCHEMA,
    table,
    add_conflicting_columns,
    write_table,
)
from trendmood.llm import queries
from trendmood.llm.embedding_dedup import embedding_duplicates
from trendmood.llm.product_quantizer import (
    ProductQuantizer,
    dequantize_directions,
    quantize_directions,
)
from trendmood.llm.vector_search import ApproximationFile, to_fixed_point
from trendmood.settings import BROADCAST_BYTES

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [-math.inf, 1.0],
    [1.0],
    [2.0, 0.0],
    [1e-30],
]


def test_finds_all_duplicate_pairs_near_threshold_and_in_skewed_group(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 16))
    dispersed = centroids[rng.integers(60, size=700)] + rng.normal(
        scale=0.15, size=(700, 16)
    )
    dense = centroids[0] + rng.normal(scale=0.05, size=(250, 16))
    rows = [
        (vector, int(rng.integers(2)))
        for vector in (dispersed * rng.uniform(0.1, 9, (700, 1))).tolist()
    ]
    rows += [
        (vector, 0)
        for vector in (
            *dense.tolist(),
            *[dense[0].tolist()] * 300,
            *EDGE_CASE_VECTORS * 2,
            [3e38],
        )
    ]
    rows += [(dense[0].tolist(), None)] * 2
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(rows)) - 50, rows)
    ]
    embeddings = add_conflicting_columns(
        table(spark, [*rows, *rows[:9], (None, [1.0], 0)], EMBEDDINGS_SCHEMA),
        "n_links",
        "kept",
    )
    with settings(spark, {BROADCAST_BYTES: "100"}):
        actual = embedding_duplicates(
            embeddings, n_lists=24, n_subspaces=5, sample_rows=500, tile_rows=64
        )
        assert_same_rows(actual, brute_force.find_embedding_duplicates(rows))


def test_ivf_probes_and_pq_lookups_prune_most_pairs():
    points = np.random.default_rng(2).normal(size=(5000, 32)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    quantizer = ProductQuantizer.fit(points, n_lists=32, n_subspaces=8, radius=0.2)
    list_ids, probe_mask = quantizer.assign(points, 0.2)
    codes, errors = quantizer.encode(points[list_ids == 0], list_ids[list_ids == 0])
    assert probe_mask.mean() < 0.15
    assert (
        quantizer.may_be_within(points[probe_mask[:, 0]], 0, codes, errors, 0.2).mean()
        < 0.01
    )


@pytest.mark.parametrize("dimension", [1, 2, 64, 1500])
def test_direction_quantization_error_is_within_bound(dimension):
    rng = np.random.default_rng(dimension)
    points = np.vstack(
        [rng.normal(size=(200, dimension)), rng.standard_cauchy((200, dimension))]
    )
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    for point in points[:, None]:
        reconstructed, error_bound = dequantize_directions(quantize_directions(point))
        assert np.linalg.norm(reconstructed - point) <= error_bound
    assert dequantize_directions(quantize_directions(points[:200]))[1] < 0.05


def test_keeps_all_vectors_without_duplicates(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, [1.0, 0.0], 1), (4, None, 0)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    assert_same_rows(
        embedding_duplicates(table(spark, rows, EMBEDDINGS_SCHEMA)), expected
    )
    assert_same_rows(
        embedding_duplicates(table(spark, rows[3:], EMBEDDINGS_SCHEMA)), expected[3:]
    )


def test_search_is_exact_with_ties_outliers_and_many_blocks(spark):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(500, 6)).tolist()
        + rng.integers(-1, 2, (300, 6)).astype(float).tolist()
    )
    vectors += (
        [[3.0] * 6] * 200
        + EDGE_CASE_VECTORS * 4
        + [[1e6, -1e6], [3e38] * 6, [-3e38] * 6]
    )
    rows = [
        (int(vec_id), vector, None)
        for vec_id, vector in zip(rng.permutation(len(vectors)) * 3 - 200, vectors)
    ]
    rows += [
        (10**6, [0.0] * 6, None),
        (2 * 10**6, [], None),
        (3 * 10**6, [math.nan], None),
    ]
    embeddings = add_conflicting_columns(
        table(spark, [*rows, *rows[:9], (None, [1.0], 0)], EMBEDDINGS_SCHEMA),
        "cells",
        "score",
    )
    with settings(
        spark, LOW_LIMIT_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "130"}
    ):
        index = ApproximationFile.build(
            to_fixed_point(embeddings), bits=3, sample_rows=100
        )
        actual = index.search(index.rows.filter(F.col("vec_id") % 25 == 0), k=7)
        assert_same_rows(actual, brute_force.find_nearest_neighbours(rows, 25, 7))


def test_search_returns_all_other_vectors_when_fewer_than_k(spark, tmp_path):
    rows = [
        (0, [1.0, -0.0001], 1),
        (1, [-1.0, 1.0], 1),
        (2, None, 1),
        (100, [0.5, 0.5], None),
    ]
    actual = queries.nearest_vectors(
        spark, write_table(tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA)
    )
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(actual, brute_force.find_nearest_neighbours(rows, 100, 10))
