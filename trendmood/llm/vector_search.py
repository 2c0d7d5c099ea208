"""Exact top-k inner product search using a vector-approximation file (VA-file).

Based on Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces", 1998. Distance is the negated score, so its lower bound gives an upper bound on the score.

The VA-file is never shuffled. Queries are broadcast in blocks of bounded size. Each task scans the cells of its
partition, then computes exact scores in descending order of upper bound until no candidate can reach the k-th score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.llm import ragged
from trendmood.llm.frames import with_struct_fields
from trendmood.llm.vectors import as_matrix, is_finite, deduplicate_by_id, sample_matrix
from trendmood.operators.ordered import top_k_per_group
from trendmood.sources.folders import empty_dataframe
from trendmood.workspace import materialize, repartition_if_small

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_MAX_COMPONENT = 2**62
_MAX_SCORE = 2**63 - 1
_PAGE_ROWS = 4096
_QUERIES_AT_ONCE = 256
_PRODUCTS_AT_ONCE = 2**20


def to_fixed_point(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, converting each component x of ``embedding`` to floor(scale * x).

    Integer scores do not depend on summation order, so ties are exact. Rows with a null id, a null vector, or a null
    or non-finite component are dropped. Rows are deduplicated by id, keeping the greatest embedding.
    Components are clamped to +/- 2 ** 62.
    """
    limit = F.lit(_MAX_COMPONENT / scale)
    vector = F.transform(
        "embedding",
        lambda x: F.floor(F.greatest(F.least(x.cast("double"), limit), -limit) * scale),
    )
    valid_df = deduplicate_by_id(
        embeddings.filter(is_finite("embedding")).select("vec_id", "embedding")
    )
    return valid_df.select("vec_id", vector.alias("vector"))


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index: materialized ``rows`` and the quantization cell boundaries, ``marks``.

    Each row holds ``vec_id``, ``vector``, ``cells`` and ``extent`` (its largest absolute component). The two outermost
    cells of each dimension are clipped to the row's extent, so an outlier loosens only its own bounds.
    """

    rows: DataFrame
    marks: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = 6, sample_rows: int = 8_192
    ) -> "ApproximationFile":
        """Build the index by quantizing :func:`to_fixed_point` vectors to ``bits`` (at most 8) bits per component.

        Cell boundaries are quantiles of at most ``sample_rows`` vectors. They affect only how tight the bounds are.
        """
        vectors = materialize(vectors)
        sample = sample_matrix(vectors, sample_rows)[0]
        sample = sample if len(sample) else np.zeros((1, sample.shape[1]))
        marks = np.quantile(
            sample.astype(np.float64), np.arange(1, 2**bits) / 2**bits, axis=0
        ).T

        @F.arrow_udf("cells binary, extent double")
        def quantize(batch: pa.Array) -> pa.Array:
            matrix = as_matrix(batch, len(marks))
            cells = np.stack(
                [
                    np.searchsorted(*pair).astype(np.uint8)
                    for pair in zip(marks, matrix.T)
                ],
                axis=1,
            )
            extents = np.abs(matrix).max(axis=1).astype(np.float64)
            return pa.StructArray.from_arrays(
                [ragged.matrix_to_binary_array(cells), extents], ["cells", "extent"]
            )

        return cls(
            materialize(
                with_struct_fields(repartition_if_small(vectors), quantize("vector"))
            ),
            marks,
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` inner products of each query.

        ``queries`` are :func:`to_fixed_point` vectors. The row with the query's own id is excluded, and a query returns
        fewer than ``k`` rows only if no more exist. Ties go to the smaller ``vec_id``. Shorter vectors, including empty
        ones, are zero-padded, and scores that overflow 64 bits are clamped to +/- (2 ** 63 - 1).
        """
        spark = queries.sparkSession
        dimension = len(self.marks)
        queries = queries.select(
            "vec_id", F.slice("vector", 1, dimension).alias("vector")
        )
        n_blocks = math.ceil(
            queries.count() * 8 * (dimension + 1) / settings.broadcast_bytes(spark)
        )
        results = [empty_dataframe(spark, f"{_MATCHES_SCHEMA}, place int")]
        for block_idx in range(n_blocks):
            block = queries.filter(
                F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block_idx
            ).toArrow()
            broadcast = spark.sparkContext.broadcast(
                (block["vec_id"].to_numpy(), as_matrix(block["vector"], dimension))
            )
            matches = self.rows.mapInArrow(
                partial(_scan, self.marks, broadcast, k), _MATCHES_SCHEMA
            )
            results.append(
                materialize(
                    top_k_per_group(
                        matches, k, ["query_id"], [F.desc("score"), "vec_id"]
                    )
                )
            )
            broadcast.destroy()
        return reduce(DataFrame.union, results).selectExpr(
            "query_id", "place AS rank", "vec_id", "score"
        )


def _scan(
    marks: np.ndarray, shared: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_ids, queries = shared.value
    searches = [
        _TopKSearch(
            query_ids[start : start + _QUERIES_AT_ONCE],
            queries[start : start + _QUERIES_AT_ONCE],
            k,
        )
        for start in range(0, len(queries), _QUERIES_AT_ONCE)
    ]
    for batch in batches:
        for start in range(0, len(batch), _PAGE_ROWS):
            page = _VectorPage(batch[start : start + _PAGE_ROWS], marks)
            for search in searches:
                search.visit(page)
    yield from (search.matches() for search in searches)


class _VectorPage:
    """A page of VA-file rows, each approximated by its cell midpoints (``middles``) and half-widths (``radii``)."""

    def __init__(self, rows: pa.RecordBatch, marks: np.ndarray):
        self.ids = rows["vec_id"].to_numpy()
        self._vectors = rows["vector"]
        edges = np.pad(marks, ((0, 0), (1, 1)), constant_values=(-np.inf, np.inf))
        cells = (
            ragged.from_binary_array(rows["cells"])[0]
            .reshape(len(rows), -1)
            .astype(np.int64)
        )
        extents = rows["extent"].to_numpy()[:, None]
        dimensions = np.arange(len(marks))
        lows = np.maximum(edges[dimensions, cells], -extents)
        highs = np.minimum(edges[dimensions, cells + 1], extents)
        # Widen the cells by a margin well above the rounding error of a floating-point product.
        self.middles = (highs + lows) / 2
        self.radii = (highs - lows) / 2 + 1e-9 * extents

    def scores(self, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Compute the exact score of each (row, query) pair. Integer wraparound matters only if the total overflows."""
        vectors = as_matrix(self._vectors.take(rows), queries.shape[1])
        exact = np.einsum("ij,ij->i", vectors, queries)
        approx = np.einsum("ij,ij->i", vectors, queries, dtype=float)
        return np.where(
            np.abs(approx) < _MAX_SCORE,
            exact,
            np.where(approx > 0, _MAX_SCORE, -_MAX_SCORE),
        )


class _TopKSearch:
    """Tracks the running top-k matches for a batch of queries across pages, as flat arrays in result order."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._owners, self._ids, self._scores = (
            np.zeros(0, np.int64) for _ in range(3)
        )
        self._kth_scores = np.full(len(queries), -np.inf)

    def visit(self, page: _VectorPage) -> None:
        query_idx, rows, upper_bounds = self._candidates(page)
        batch_size = self._k
        while len(query_idx):
            in_batch = _positions_within_runs(query_idx) < batch_size
            self._admit(page, query_idx[in_batch], rows[in_batch])
            is_candidate = ~in_batch & (upper_bounds >= self._kth_scores[query_idx])
            query_idx = query_idx[is_candidate]
            rows = rows[is_candidate]
            upper_bounds = upper_bounds[is_candidate]
            batch_size *= 2

    def matches(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "query_id": self._query_ids[self._owners],
                "vec_id": self._ids,
                "score": self._scores,
            }
        )

    def _candidates(
        self, page: _VectorPage
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's rows whose upper bound reaches the lower bound on its k-th score, highest first."""
        queries = self._queries.astype(np.float64)
        estimates = queries @ page.middles.T
        margins = np.abs(queries) @ page.radii.T
        is_not_self = self._query_ids[:, None] != page.ids
        thresholds = self._kth_scores
        if len(page.ids) > self._k:
            lower_bounds = np.where(
                is_not_self, np.minimum(estimates - margins, float(_MAX_SCORE)), -np.inf
            )
            thresholds = np.maximum(
                thresholds, np.partition(lower_bounds, -self._k, axis=1)[:, -self._k]
            )
        upper_bounds = np.maximum(estimates + margins, -float(_MAX_SCORE))
        query_idx, rows = np.nonzero(
            is_not_self & (upper_bounds >= thresholds[:, None])
        )
        upper_bounds = upper_bounds[query_idx, rows]
        order = np.lexsort((-upper_bounds, query_idx))
        return query_idx[order], rows[order], upper_bounds[order]

    def _admit(
        self, page: _VectorPage, query_idx: np.ndarray, rows: np.ndarray
    ) -> None:
        chunks = ragged.chunk_by_weight(
            np.full(len(rows), self._queries.shape[1]), _PRODUCTS_AT_ONCE
        )
        scores = np.concatenate(
            [
                self._scores,
                *(
                    page.scores(rows[chunk], self._queries[query_idx[chunk]])
                    for chunk in chunks
                ),
            ]
        )
        query_idx, ids = np.concatenate([self._owners, query_idx]), np.concatenate(
            [self._ids, page.ids[rows]]
        )
        order = np.lexsort((ids, -scores, query_idx))
        ranks = _positions_within_runs(query_idx[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._owners, self._ids, self._scores = (
            query_idx[top_k],
            ids[top_k],
            scores[top_k],
        )
        self._kth_scores[query_idx[kth]] = scores[kth]


def _positions_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run of equal keys."""
    bounds = ragged.run_bounds(keys)
    return np.arange(len(keys)) - np.repeat(bounds[:-1], np.diff(bounds))
