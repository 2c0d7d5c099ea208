"""Distribute an exact number of blocks from each source across shards, emulating a global random shuffle.

Each tree node represents a range of shards and holds a range of draws per source. Splitting a node gives its left
child a proportional number of blocks, and a multivariate hypergeometric sample determines their sources.
A node's random state depends only on the seed and its position in the tree, so subtrees can be split independently
and task retries are deterministic.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.llm import ragged
from trendmood.llm.words import mix_uint64

# NumPy's multivariate hypergeometric sampler requires fewer than one billion items.
MAX_BLOCKS = 9 * 10**8
# Additional sources go into separate trees, which bounds the size of a node.
SOURCES_PER_TREE = 4096
_LEVELS_PER_STAGE = 8
_BLOCKS_PER_BATCH = 2**18
_NODE_SCHEMA = (
    "tree bigint, first_shard bigint, end_shard bigint, "
    "sources array<bigint>, quotas array<bigint>, first_draws array<bigint>, n_draws array<bigint>"
)


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every ``block`` in ``range(quota)`` for each ``source_number``.

    Within a tree, shard sizes differ by at most one block.
    """
    by_tree = quotas.filter("quota > 0").groupBy(
        F.expr(f"source_number DIV {SOURCES_PER_TREE}").alias("tree")
    )
    nodes = by_tree.agg(
        F.array_sort(F.collect_list(F.struct("source_number", "quota"))).alias("own")
    ).selectExpr(
        "tree",
        "0L AS first_shard",
        f"{n_shards}L AS end_shard",
        "own.source_number AS sources",
        "own.quota AS quotas",
        "array_repeat(0L, size(own)) AS first_draws",
        "own.quota AS n_draws",
    )
    n_partitions = min(n_shards, settings.shuffle_partitions(quotas.sparkSession))
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_STAGE):
        nodes = nodes.mapInArrow(partial(_split_nodes, seed), _NODE_SCHEMA).repartition(
            n_partitions, "tree", "first_shard"
        )
    return nodes.mapInArrow(
        partial(_sample_blocks, seed, n_shards),
        "source_number bigint, block bigint, shard int",
    )


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)`` to each value without materializing the permutation.

    Uses cycle walking: a Feistel network over the next power of four is applied until the value is back in range.
    """
    values, sizes, pending = (
        values.astype(np.uint64),
        sizes.astype(np.uint64),
        np.arange(len(values)),
    )
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(6):
            key = mix_uint64(key + np.uint64(1))
            left, right = right, left ^ (mix_uint64(mix_uint64(right + key)) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {
                name: np.array(value)
                for name, value in batch[i : i + 1].to_pylist()[0].items()
            }


def _split_nodes(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for node in _iter_rows(batches):
        for descendant in _expand_subtree(node, _LEVELS_PER_STAGE, seed):
            yield pa.RecordBatch.from_pylist(
                [{name: value.tolist() for name, value in descendant.items()}]
            )


def _expand_subtree(node: dict, n_levels: int, seed: int) -> Iterator[dict]:
    """Yield the descendants at depth ``n_levels`` and any shallower leaves, skipping nodes with no draws."""
    first_shard = node["first_shard"]
    end_shard = node["end_shard"]
    n_draws = node["n_draws"]
    if not n_draws.any():
        return
    if n_levels == 0 or end_shard - first_shard == 1:
        yield node
        return
    mid = (first_shard + end_shard) // 2
    rng = np.random.default_rng(
        [seed, int(node["tree"]), int(first_shard), int(end_shard)]
    )
    n_left = rng.multivariate_hypergeometric(
        n_draws, n_draws.sum() * (mid - first_shard) // (end_shard - first_shard)
    )
    yield from _expand_subtree(
        node | {"end_shard": mid, "n_draws": n_left}, n_levels - 1, seed
    )
    right_fields = {
        "first_shard": mid,
        "first_draws": node["first_draws"] + n_left,
        "n_draws": n_draws - n_left,
    }
    yield from _expand_subtree(node | right_fields, n_levels - 1, seed)


def _sample_blocks(
    seed: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each leaf's draws to blocks using one permutation per source.

    The leaves' draw ranges are disjoint, so no block is assigned twice.
    """
    for leaf in _iter_rows(batches):
        shard = (leaf["first_shard"] + leaf["tree"]) % n_shards
        for chunk in ragged.chunk_by_weight(leaf["n_draws"], _BLOCKS_PER_BATCH):
            n_draws = leaf["n_draws"][chunk]
            sources, quotas = (
                np.repeat(leaf[name][chunk], n_draws) for name in ("sources", "quotas")
            )
            keys = mix_uint64(mix_uint64(sources.astype(np.uint64)) + np.uint64(seed))
            blocks = permute(
                ragged.concat_ranges(leaf["first_draws"][chunk], n_draws), quotas, keys
            )
            shards = np.full(len(blocks), shard, np.int32)
            yield pa.record_batch(
                {"source_number": sources, "block": blocks, "shard": shards}
            )
