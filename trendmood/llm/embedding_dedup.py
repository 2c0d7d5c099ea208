"""Find near-duplicate embeddings using inverted lists of product-quantised residuals (IVF-PQ).

Identical vectors are deduplicated first. Each distinct vector is a member of one list and, as a query, probes the
lists that may contain a neighbour. A probe uses distance lookup tables over the members' PQ codes and needs only the
query's ``outline``, its direction quantised to one byte per component. Full vectors are fetched for the remaining
candidates to compute exact cosine similarities. Probes and lookups both use bounds rather than estimates, so the
training sample affects only the speed of the search, not its results.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.llm import ragged
from trendmood.llm.frames import (
    find_connected_components,
    with_component_id,
    with_struct_fields,
)
from trendmood.llm.product_quantizer import (
    ProductQuantizer,
    dequantize_directions,
    quantize_directions,
)
from trendmood.llm.vectors import as_matrix, is_finite, deduplicate_by_id, sample_matrix
from trendmood.operators.skew import broadcast_if_small, salted_join
from trendmood.workspace import materialize, repartition_if_small

_MATCHES_SCHEMA = "vec_id bigint, reaches bigint, n_links bigint"
_TILE_KEYS = "label", "list_id", "tile"
_LOOKUP_ONLY_COLUMNS = "outline", "codes", "error"
_INDEX_BATCH_SIZE = 2048


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    n_lists: int | None = None,
    n_subspaces: int = 8,
    sample_rows: int = 16_384,
    tile_rows: int = 2_048,
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links``, the number of other vectors linked to it; ``component_id``, the
    smallest id in its connected component; and ``kept``, whether ``vec_id`` equals ``component_id``.

    A vector has no links if its label is null, or if it is null, empty or zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows with a null id are dropped, and only the greatest row is kept
    for a duplicate id. The index is fitted on at most ``sample_rows`` vectors but covers all ``n`` valid ones.
    ``n_lists`` defaults to ``sqrt(n) / 4``, capped so that the sample has 16 vectors per list. A task compares about
    ``tile_rows`` queries with as many list members at a time, and emits a count and one edge per vector instead of
    all matching pairs.
    """
    deduplicated = deduplicate_by_id(
        embeddings.select("vec_id", F.col("embedding").alias("vector"), "label")
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite("vector")
        & F.exists("vector", lambda x: x != 0)
    )
    content_hash = F.expr(
        "struct(xxhash64(label, vector) AS one, xxhash64(1, vector, label) AS other)"
    )
    valid_df = deduplicated.filter(is_valid).withColumn("content", content_hash)
    result = deduplicated.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )

    sample, n_valid = sample_matrix(valid_df, sample_rows)
    if n_valid:
        sample = _normalize_vectors(
            sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
        )
        n_lists = n_lists or math.ceil(math.sqrt(n_valid) / 4)
        quantizer = ProductQuantizer.fit(
            sample, n_lists, n_subspaces, _cosine_to_distance(threshold)
        )
        result = result.unionByName(
            _link_similar_vectors(valid_df, quantizer, threshold, tile_rows)
        )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _cosine_to_distance(similarity: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * similarity)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, preserving cosines while keeping squares in range."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _link_similar_vectors(
    valid_df: DataFrame, quantizer: ProductQuantizer, threshold: float, tile_rows: int
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for every ``vec_id``."""
    quantizer_broadcast = valid_df.sparkSession.sparkContext.broadcast(
        (quantizer.centroids, quantizer.codebooks)
    )

    def filter_tile(tile: pa.Table) -> pa.Table:
        return _filter_candidates(
            ProductQuantizer(*quantizer_broadcast.value),
            _cosine_to_distance(threshold),
            tile,
        )

    def rerank_tile(tile: pa.Table) -> pa.Table:
        return _rerank(threshold, tile)

    index = _index(valid_df, quantizer_broadcast, _cosine_to_distance(threshold))
    tiles = _partition_into_tiles(index.drop("content"), tile_rows)
    candidates = materialize(
        tiles.groupBy(*_TILE_KEYS).applyInArrow(
            filter_tile, tiles.drop(*_LOOKUP_ONLY_COLUMNS).schema
        )
    )
    vectors = valid_df.select("vec_id", "vector").join(
        broadcast_if_small(candidates.select("vec_id")), "vec_id", "semi"
    )
    matches = materialize(
        candidates.join(vectors, "vec_id")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(rerank_tile, _MATCHES_SCHEMA)
    )

    components = find_connected_components(
        matches.filter("vec_id != reaches").select("vec_id", "reaches")
    )
    link_counts = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    results = with_component_id(
        index.join(link_counts, "vec_id", "left"), components, "vec_id", "component_id"
    ).selectExpr(
        "content", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id"
    )
    return salted_join(
        materialize(valid_df.select("vec_id", "content")), results, ["content"]
    ).drop("content")


def _index(
    valid_df: DataFrame, quantizer_broadcast: Broadcast, radius: float
) -> DataFrame:
    """Build one index entry per distinct ``content`` hash, with its smallest id and its row count (``copies``)."""

    @F.arrow_udf(
        "home int, probes array<int>, outline binary, codes binary, error float"
    )
    def encode_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        build_entries = partial(
            _build_index_entries, ProductQuantizer(*quantizer_broadcast.value), radius
        )
        for vectors in batches:
            yield from (
                build_entries(vectors[i : i + _INDEX_BATCH_SIZE])
                for i in range(0, len(vectors), _INDEX_BATCH_SIZE)
            )

    indexed = with_struct_fields(
        repartition_if_small(valid_df), encode_vectors("vector")
    )
    first_entry = F.min_by(
        F.struct(*indexed.drop("vector", "content").columns), "vec_id"
    )
    deduplicated = indexed.groupBy("content").agg(
        first_entry.alias("entry"), F.count("*").alias("copies")
    )
    return materialize(deduplicated.select("content", "copies", "entry.*"))


def _partition_into_tiles(index: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each list's members and queries to tiles. Large lists are split into a grid to avoid skew on a label."""
    probes = index.withColumn("list_id", F.explode("probes"))
    grid_sizes = probes.groupBy("label", "list_id").agg(
        F.ceil(F.count("*") / tile_rows).alias("n_across"),
        F.ceil(F.count_if(F.col("home") == F.col("list_id")) / tile_rows).alias(
            "n_down"
        ),
    )
    probes = probes.join(
        broadcast_if_small(materialize(grid_sizes.filter("n_across > 1"))),
        ["label", "list_id"],
        "left",
    )
    probes = probes.withColumns(
        {name: F.greatest(name, F.lit(1)) for name in ("n_across", "n_down")}
    )
    grid_col, grid_row = (
        F.pmod(F.xxhash64("vec_id"), name) for name in ("n_across", "n_down")
    )
    is_list_member = F.col("home") == F.col("list_id")

    # Replicate each query to every tile in its grid column. List members are also replicated along their grid row.
    col_tiles = F.transform(
        F.sequence(F.lit(0), F.col("n_down") - 1),
        lambda row: row * F.col("n_across") + grid_col,
    )
    row_tiles = F.sequence(
        grid_row * F.col("n_across"), (grid_row + 1) * F.col("n_across") - 1
    )
    tiles = probes.withColumn(
        "tile",
        F.explode(
            F.when(is_list_member, F.array_union(col_tiles, row_tiles)).otherwise(
                col_tiles
            )
        ),
    )
    role_flags = {
        "visits": F.col("tile") % F.col("n_across") == grid_col,
        "is_member": is_list_member & (F.expr("tile DIV n_across") == grid_row),
    }
    member_only_columns = {
        name: F.when(F.col("is_member"), F.col(name))
        for name in ("probes", "codes", "error")
    }
    return (
        tiles.withColumns(role_flags)
        .withColumns(member_only_columns)
        .drop("n_across", "n_down")
    )


def _build_index_entries(
    quantizer: ProductQuantizer, radius: float, vectors: pa.Array
) -> pa.Array:
    unit_vectors = _normalize_vectors(as_matrix(vectors, quantizer.centroids.shape[1]))
    list_ids, probe_mask = quantizer.assign(unit_vectors, radius)
    codes, errors = quantizer.encode(unit_vectors, list_ids)
    probes = ragged.to_list_array(
        np.nonzero(probe_mask)[1].astype(np.int32),
        ragged.lengths_to_bounds(probe_mask.sum(axis=1)),
    )
    columns = {
        "home": list_ids.astype(np.int32),
        "probes": probes,
        "outline": ragged.matrix_to_binary_array(quantize_directions(unit_vectors)),
        "codes": ragged.matrix_to_binary_array(codes),
        "error": errors,
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _get_candidate_pairs(
    tile: pa.Table,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows sorted by id, the member and query indices, and a mask of the pairs to compare in this tile.

    A pair that occurs in both directions is counted only where the vector with the smaller id is the member.
    """
    tile = tile.sort_by("vec_id").combine_chunks().to_batches()[0]
    member_idx, query_idx = (
        np.flatnonzero(tile[name].to_numpy(zero_copy_only=False))
        for name in ("is_member", "visits")
    )
    list_ids = tile["home"].to_numpy()
    probes, probe_bounds = ragged.from_list_array(tile["probes"].take(member_idx))
    probe_mask = np.zeros(
        (len(member_idx), probes.max(initial=list_ids.max()) + 1), bool
    )
    probe_mask[ragged.parent_indices(probe_bounds), probes] = True
    return (
        tile,
        member_idx,
        query_idx,
        (member_idx[:, None] < query_idx) | ~probe_mask[:, list_ids[query_idx]],
    )


def _filter_candidates(
    quantizer: ProductQuantizer, radius: float, tile: pa.Table
) -> pa.Table:
    """Keep the rows that may have a neighbour in this tile, based on the quantised queries and PQ codes."""
    tile, member_idx, query_idx, pair_mask = _get_candidate_pairs(tile)
    if pair_mask.any():
        quantized_queries = ragged.from_binary_array(
            tile["outline"].take(query_idx), np.int8
        )[0].reshape(len(query_idx), -1)
        codes = ragged.from_binary_array(tile["codes"].take(member_idx))[0].reshape(
            len(member_idx), -1
        )
        queries, query_error = dequantize_directions(quantized_queries)
        errors = tile["error"].take(member_idx).to_numpy()
        pair_mask &= quantizer.may_be_within(
            queries, tile["list_id"][0].as_py(), codes, errors, radius + query_error
        )
    candidate_idx = np.union1d(
        member_idx[pair_mask.any(axis=1)], query_idx[pair_mask.any(axis=0)]
    )
    return pa.Table.from_batches(
        [tile.drop_columns(list(_LOOKUP_ONLY_COLUMNS)).take(candidate_idx)]
    )


def _rerank(threshold: float, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs by exact cosine similarity and return one row per linked vector.

    ``reaches`` is the smallest id in the vector's component within the tile. ``n_links`` includes neighbours' copies.
    """
    tile, member_idx, query_idx, adjacency = _get_candidate_pairs(tile)
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _rescale_vectors(
        as_matrix(tile["vector"], tile["vector"].value_lengths().to_numpy().max())
    )
    squared_norms = np.square(vectors).sum(axis=1)
    cosines = vectors[member_idx] @ vectors[query_idx].T
    cosines /= np.sqrt(np.outer(squared_norms[member_idx], squared_norms[query_idx]))
    adjacency &= cosines >= threshold

    n_links = np.zeros(len(tile), np.int64)
    n_links[member_idx] += adjacency @ copies[query_idx]
    n_links[query_idx] += copies[member_idx] @ adjacency
    root_ids = ids[_propagate_min_labels(len(tile), member_idx, query_idx, adjacency)]
    return pa.table({"vec_id": ids, "reaches": root_ids, "n_links": n_links}).filter(
        n_links > 0
    )


def _propagate_min_labels(
    n_nodes: int, member_idx: np.ndarray, query_idx: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Find the smallest node in each node's connected component using label propagation and pointer jumping."""
    labels = np.arange(n_nodes, dtype=np.int32)
    while True:
        previous = labels.copy()
        np.minimum.at(
            labels,
            previous[member_idx],
            np.where(adjacency, previous[query_idx], n_nodes).min(1, initial=n_nodes),
        )
        np.minimum.at(
            labels,
            previous[query_idx],
            np.where(adjacency.T, previous[member_idx], n_nodes).min(
                1, initial=n_nodes
            ),
        )
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        if np.array_equal(labels, previous):
            return labels
