"""Word shingles and their MinHash values, for a batch of texts inside a task.

Words are the runs between ASCII white space, with A to Z lower-cased. A text's set holds its distinct runs of
``width`` words; with fewer words, the whole sequence as one; and without words, nothing.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendmood.llm import ragged
from trendmood.llm.words import hash_words, mix_uint64, split_words

# So many 32-bit values stay in the processor's cache while one hash function after the other passes over them.
_CACHED_VALUES = 2**16


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's set as ascending 64-bit hashes."""
    words, bounds = split_words(pc.ascii_lower(texts))
    n_words = np.diff(bounds)
    # Zeros follow every text, so that the one shingle of a short text does not reach into the next.
    starts = bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[ragged.concat_ranges(starts, n_words)] = hash_words(words)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = mix_uint64(hashes + padded[offset : offset - width])

    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    ordered = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [own[ragged.run_bounds(own)[:-1]] for own in ordered]


def compute_minhash_signatures(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """A row of ``n_hashes`` values per set, and of zeros for an empty one. Each odd factor permutes the hashes."""
    factors = (
        mix_uint64(mix_uint64(np.arange(1, n_hashes + 1, dtype=np.uint64))).astype(
            np.uint32
        )
        | 1
    )
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    filled = np.flatnonzero(sizes)
    signatures = np.zeros((len(sets), n_hashes), np.uint32)
    for chunk in ragged.chunk_by_weight(sizes[filled], _CACHED_VALUES):
        own = filled[chunk]
        values = np.concatenate([sets[place] for place in own]).astype(np.uint32)
        starts = ragged.lengths_to_bounds(sizes[own])[:-1]
        permuted = np.empty_like(values)
        least = np.empty((n_hashes, len(own)), np.uint32)
        for factor, row in zip(factors, least):
            np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts, out=row
            )
        signatures[own] = least.T
    return signatures
