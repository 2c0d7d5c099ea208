"""Word splitting, hashing and caching for text batches within a task, using Arrow and NumPy arrays."""

import os
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trendmood.llm import ragged

# Texts are processed in chunks of this size to keep intermediate arrays small.
CHUNK_BYTES = 2 * 2**20
# A task's index of distinct words is reset when it exceeds this size.
INDEX_BYTES = 16 * 2**20


def resolve_tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file on the driver. Relative names are resolved against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Release unused Arrow memory when ``task`` finishes. Idle Python workers stay alive and would retain it."""

    @wraps(task)
    def wrapper(*args):
        yield from task(*args)
        pa.default_memory_pool().release_unused()

    return wrapper


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_bytes`` without splitting any text. Nulls become empty strings."""
    texts = texts.cast(pa.string())
    texts = texts.fill_null("") if texts.null_count else texts
    return (
        texts[chunk]
        for chunk in ragged.chunk_by_weight(
            pc.binary_length(texts).to_numpy(), chunk_bytes
        )
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return a flat array of words and each text's offsets into it."""
    splits = pc.ascii_split_whitespace(texts)
    flat = splits.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return (
        flat.filter(is_word),
        ragged.lengths_to_bounds(is_word)[splits.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers. The multiplier is 2 ** 64 / the golden ratio."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


class WordIndex:
    """Assigns a cache slot to each distinct word seen by a task, so that each is tokenized only once."""

    def __init__(self):
        self._known = pa.array([], pa.string())

    def number(self, words: pa.Array) -> tuple[np.ndarray, int, pa.Array]:
        """Return each word's slot, the first new slot, and the newly indexed words. A full index resets to slot 0."""
        first_new_slot = len(self._known) if self._known.nbytes <= INDEX_BYTES else 0
        cached_words = self._known[:first_new_slot].cast(words.type)
        encoded = words.dictionary_encode()
        # Build the hash table on the input words, the much smaller side, and probe it with the cached words.
        positions = (
            pc.index_in(cached_words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        slots = np.full(len(encoded.dictionary), -1, np.int32)
        slots[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = encoded.dictionary.filter(slots < 0)
        slots[slots < 0] = first_new_slot + np.arange(len(new_words))
        self._known = pa.concat_arrays([cached_words, new_words])
        return slots[encoded.indices.to_numpy()], first_new_slot, new_words


class WordTokenCache:
    """Caches the token ids of each word, keyed by its :class:`WordIndex` slot."""

    def __init__(self):
        self._ids = np.zeros(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    def put(self, first_slot: int, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Replace all cache entries from ``first_slot`` onward."""
        offset = self._bounds[first_slot]
        self._ids = np.concatenate([self._ids[:offset], ids], dtype=np.int32)
        self._bounds = np.concatenate([self._bounds[:first_slot], bounds + offset])

    def spell(
        self, slots: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand sequences of word slots into sequences of token ids."""
        starts = self._bounds[slots]
        lengths = self._bounds[1:][slots] - starts
        return (
            self._ids[ragged.concat_ranges(starts, lengths)],
            ragged.lengths_to_bounds(lengths)[bounds],
        )
