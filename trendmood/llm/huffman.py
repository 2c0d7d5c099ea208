"""Canonical, length-limited Huffman coding for batches of id sequences."""

from functools import cached_property

import numpy as np

from trendmood.llm import ragged

# A code plus up to seven bits of leading offset or trailing padding must fit in 31 bits.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id, limited to ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg, "A Fast Algorithm for Optimal Length-Limited Huffman
    Codes", 1990. Ties in count are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not len(used_ids) <= 2**max_bits <= 2**MAX_CODE_BITS:
        raise ValueError(
            f"{len(used_ids)} ids cannot be given codes of at most {max_bits} bits."
        )

    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code defined by ``lengths``, with codes assigned in ascending order of length and id.

    Bits are packed most significant first. Each sequence is byte-aligned and split into blocks of ``block_ids`` ids.
    A checkpoint is a block's bit offset within its sequence, which allows the block to be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths, self.block_ids = lengths, block_ids
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")].astype(
            np.int32
        )
        self._unused_bits = self._width - lengths[self._ids].astype(np.int64)

    @cached_property
    def codes(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = (
            ragged.lengths_to_bounds(1 << self._unused_bits)[:-1] >> self._unused_bits
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each bit string of the maximum code length to the id whose code is its prefix."""
        table = np.repeat(self._ids, 1 << self._unused_bits)
        return np.pad(table, (0, 2**self._width - len(table)))

    def n_blocks(self, n_ids: np.ndarray) -> np.ndarray:
        return -(-n_ids // self.block_ids)

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the encoded bytes, the byte bounds of each sequence, and the checkpoint of each block."""
        n_ids = np.diff(bounds)
        widths, codes = self.lengths[ids], self.codes[ids]
        padding = (-ragged.segment_sums(widths, bounds) % 8).astype(np.uint8)[n_ids > 0]
        last_indices = bounds[1:][n_ids > 0] - 1
        widths[last_indices] += padding
        codes[last_indices] <<= padding
        offsets = ragged.lengths_to_bounds(widths)

        # Align each code in a 64-bit window: the 32-bit word in which it starts, plus the next word.
        codes <<= 64 - widths - (offsets[:-1].astype(np.uint8) & 31)
        word_pairs = np.bitwise_or.reduceat(
            codes, ragged.run_bounds(offsets[:-1] >> 5)[:-1]
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs.astype(np.uint32)

        n_blocks = self.n_blocks(n_ids)
        sequence_starts = np.repeat(bounds[:-1], n_blocks)
        block_starts = (
            sequence_starts
            + ragged.concat_ranges(np.zeros_like(n_blocks), n_blocks) * self.block_ids
        )
        checkpoints = offsets[block_starts] - offsets[sequence_starts]
        return words.astype(">u4").view(np.uint8), offsets[bounds] >> 3, checkpoints

    def decode(
        self, data: np.ndarray, bit_offsets: np.ndarray, n_ids: np.ndarray
    ) -> np.ndarray:
        """Decode the first ``n_ids`` ids of each block at ``bit_offsets``, vectorised across blocks."""
        n_steps = int(n_ids.max(initial=0))
        padded = np.concatenate([data, np.zeros(4 * n_steps + 4, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        ids = np.empty((n_steps, len(bit_offsets)), np.int32)
        offsets = bit_offsets.copy()
        for step in range(n_steps):
            lookahead = windows[offsets >> 3] >> (32 - self._width - (offsets & 7))
            ids[step] = self._table[lookahead & (len(self._table) - 1)]
            offsets += self.lengths[ids[step]]
        return ids.T[np.arange(n_steps) < n_ids[:, None]]
