"""An LSH forest stored as a single sorted table, based on Bawa, Condie and Ganesan, "LSH Forest", 2005.

Each tree labels a document with a sequence of MinHash values. The first ``min_depth`` values are hashed with the tree
index into a ``region`` (an LSH bucket), and one byte of each remaining value forms the ``path`` within that region.
Sorting by region and path makes the documents with the longest common prefixes adjacent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.llm import ragged
from trendmood.llm.shingles import compute_minhash_signatures
from trendmood.llm.words import mix_uint64

PATH_DEPTH = 7
_CANDIDATES_SCHEMA = (
    "doc_id bigint, depth bigint, neighbour bigint, crowded_region bigint"
)


@dataclass(frozen=True)
class LSHForest:
    """MinHash LSH forest for generating near-duplicate candidate pairs.

    Two sets with Jaccard similarity s share no region with probability (1 - s ** min_depth) ** n_trees. With the
    defaults, that is 2 in 100,000 at 0.75 and 1 in 8 million at 0.8. A region with more than ``leaf_size`` documents
    is marked as crowded and split on longer prefixes until its branches fit that limit.
    """

    n_trees: int = 40
    min_depth: int = 5
    leaf_size: int = 4

    def labels(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per shingle set, containing its region in each tree followed by its path in each tree."""
        depth = self.min_depth + PATH_DEPTH
        hashes = compute_minhash_signatures(shingle_sets, self.n_trees * depth).reshape(
            len(shingle_sets), self.n_trees, depth
        )
        regions = mix_uint64(np.arange(self.n_trees, dtype=np.uint64))
        paths = np.uint64(0)
        for level in range(self.min_depth):
            regions = mix_uint64(regions + hashes[:, :, level])
        for level in range(self.min_depth, depth):
            paths = paths << np.uint64(8) | hashes[:, :, level] & 0xFF
        return np.hstack([regions, paths]).view(np.int64)

    def scan(self, sketches: DataFrame, percent: int) -> DataFrame:
        """Build the sorted forest from ``doc_id``, ``n_shingles`` and ``labels``, and scan it for candidates.

        Returns two kinds of rows. Candidate pairs set ``neighbour`` to a smaller id that is in the same leaf or
        adjacent in sort order, and whose set size allows a similarity of ``percent``; ``depth`` is the common prefix
        length. The other rows set ``crowded_region`` to a region in which the document may not have been paired with
        every member; ``depth`` is its leaf depth. Range partitioning spreads a large region over many tasks.
        """
        tree_labels = F.arrays_zip(
            *(F.slice("labels", start, self.n_trees) for start in (1, self.n_trees + 1))
        )
        entries = sketches.select(
            "doc_id", "n_shingles", F.inline(tree_labels).alias("region", "path")
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._read_off(
                    *(column.to_numpy() for column in batch.columns), percent
                )

        keys = "region", "path", "doc_id"
        return (
            entries.repartitionByRange(*keys)
            .sortWithinPartitions(*keys)
            .mapInArrow(scan_partition, _CANDIDATES_SCHEMA)
        )

    def _read_off(
        self,
        ids: np.ndarray,
        sizes: np.ndarray,
        regions: np.ndarray,
        paths: np.ndarray,
        percent: int,
    ) -> Iterator[pa.RecordBatch]:
        path_diffs = paths[1:] ^ paths[:-1]
        adjacent_prefix_lengths = self.min_depth + sum(
            path_diffs >> 8 * level == 0 for level in range(PATH_DEPTH)
        )
        adjacent_prefix_lengths[regions[1:] != regions[:-1]] = 0
        leaf_depths = np.full(len(ids), self.min_depth)
        for depth in range(self.min_depth, self.min_depth + PATH_DEPTH):
            branch_ids = ragged.lengths_to_bounds(adjacent_prefix_lengths < depth)
            leaf_depths += np.bincount(branch_ids)[branch_ids] > self.leaf_size

        prefix_lengths = adjacent_prefix_lengths
        for offset in range(1, min(self.leaf_size, len(ids))):
            left = np.flatnonzero(
                prefix_lengths
                >= (self.min_depth if offset == 1 else leaf_depths[:-offset])
            )
            pair_sizes = sizes[left], sizes[left + offset]
            left = left[
                100 * np.minimum(*pair_sizes) >= percent * np.maximum(*pair_sizes)
            ]
            pair_ids = ids[left], ids[left + offset]
            yield _build_candidates_batch(
                np.maximum(*pair_ids),
                prefix_lengths[left],
                neighbour=np.minimum(*pair_ids),
            )
            prefix_lengths = np.minimum(
                prefix_lengths[:-1], adjacent_prefix_lengths[offset:]
            )

        # Treat the first and last regions as crowded because they may span batch boundaries.
        is_crowded = (
            (leaf_depths > self.min_depth)
            | (regions == regions[0])
            | (regions == regions[-1])
        )
        yield _build_candidates_batch(
            ids[is_crowded], leaf_depths[is_crowded], crowded_region=regions[is_crowded]
        )


def _build_candidates_batch(
    ids: np.ndarray, depths: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    nulls = pa.nulls(len(ids), pa.int64())
    return pa.record_batch(
        {"doc_id": ids, "depth": depths, "neighbour": nulls, "crowded_region": nulls}
        | columns
    )
