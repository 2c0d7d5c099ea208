"""Inverted file index with product-quantised residuals (IVF-PQ).

Based on Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search", 2011.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAX_CODES = 256
_ROWS_PER_CENTROID = 16
_K_MEANS_ITERATIONS = 6
# Allows for float32 rounding error in distances, so that a bound never excludes a true neighbour.
_TOLERANCE = 1e-3


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += np.square(centroids).sum(axis=1)
    distances += np.square(points).sum(axis=1)[:, None]
    return distances


def k_means(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids. ``points`` must already be shuffled."""
    centroids = points[
        : np.clip(len(points) // _ROWS_PER_CENTROID, 1, max_centroids)
    ].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[counts > 0] / counts[counts > 0, None].astype(points.dtype)
    return centroids


def quantize_directions(points: np.ndarray) -> np.ndarray:
    """Quantise each point's direction to one int8 per component."""
    return np.rint(points * (127 / np.abs(points).max(axis=1, keepdims=True))).astype(
        np.int8
    )


def dequantize_directions(quantized: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the reconstructed unit vectors and an upper bound on their distance from the original directions.

    Rounding changes each component by at most 0.5, and normalising at most doubles the relative error.
    """
    points = quantized.astype(np.float32)
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / norms, float(np.sqrt(points.shape[1]) / norms.min())


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse ``centroids`` for the inverted lists and one residual codebook per subspace. Points are float32."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, n_subspaces: int, radius: float
    ) -> "ProductQuantizer":
        """Train on ``sample``, deduplicating centroids within ``radius`` since their lists would be probed together."""
        centroids = k_means(sample, n_lists)
        centroids = centroids[
            ~np.tril(squared_distances(centroids, centroids) < radius**2, -1).any(
                axis=1
            )
        ]
        residuals = (
            sample - centroids[squared_distances(sample, centroids).argmin(axis=1)]
        )
        subspaces = np.array_split(residuals, min(n_subspaces, sample.shape[1]), axis=1)
        return cls(
            centroids,
            [
                k_means(np.ascontiguousarray(subspace), _MAX_CODES)
                for subspace in subspaces
            ],
        )

    def assign(
        self, points: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's assigned list id and a mask of the lists it must probe.

        Two points within ``radius`` that are assigned to different lists lie on opposite sides of the hyperplane
        between the two centroids, so one of them is within half the radius of it. That point probes the other's list.
        """
        distances = squared_distances(points, self.centroids)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(squared_distances(self.centroids[list_ids], self.centroids), 0)
        )
        return (
            list_ids,
            distances - distances.min(axis=1, keepdims=True)
            <= radius * centroid_distances + _TOLERANCE,
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code (one byte per subspace) and its Euclidean reconstruction error."""
        codes = []
        squared_errors = np.zeros(len(points), np.float32)
        for table in self._tables(points - self.centroids[list_ids]):
            codes.append(table.argmin(axis=1).astype(np.uint8))
            squared_errors += table.min(axis=1)
        return np.stack(codes, axis=1), np.sqrt(
            np.maximum(squared_errors, 0) + _TOLERANCE**2
        )

    def may_be_within(
        self,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a (list members, queries) mask of the pairs that may be within ``radius``.

        Uses asymmetric distances between exact queries and quantised members. By the triangle inequality, the true
        distance is at least the asymmetric distance minus the member's reconstruction error.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for table, subspace_codes in zip(
            self._tables(queries - self.centroids[list_id]), codes.T
        ):
            distances += table.T[subspace_codes]
        return distances <= np.square(errors + radius + _TOLERANCE)[:, None]

    def _tables(self, residuals: np.ndarray) -> Iterator[np.ndarray]:
        return map(
            squared_distances,
            np.array_split(residuals, len(self.codebooks), axis=1),
            self.codebooks,
        )
