"""Lexicon-based maximum-probability word segmentation of Han text, vectorized over a batch of texts.

This is the only text processing step that SQL expressions cannot do efficiently. It only inserts spaces; everything
before and after it runs in the JVM.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIRST_HAN, _LAST_HAN = 0x4E00, 0x9FFF
_N_CODE_POINTS = sys.maxunicode + 1
# Segmentations whose log probabilities are within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9
# Approximate number of characters segmented per chunk, to keep intermediate arrays small.
_CHUNK_SIZE = 50_000

# One level per prefix length: the prefixes, each as (parent index, last character) packed into an integer, and their
# log probabilities as words. The last log probability is the fallback for prefixes missing from the level.
Trie = list[tuple[pd.Index, np.ndarray]]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [array[indices] for array in arrays]


def build_trie(words: Sequence[str], freqs: Sequence[float], total_freq: float) -> Trie:
    """Build a trie of ``words``, summing the frequencies of duplicates. Unknown single characters get frequency 1."""
    codes = _to_code_points("".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    nodes = np.zeros_like(lengths)
    weights = np.asarray(freqs, float)
    trie = []
    for length in range(1, lengths.max(initial=1) + 1):
        starts, nodes, weights, lengths = _filter_arrays(
            lengths >= length, starts, nodes, weights, lengths
        )
        nodes, prefixes = pd.factorize(
            nodes * _N_CODE_POINTS + codes[starts + length - 1]
        )
        freq = np.bincount(
            nodes, weights * (lengths == length), minlength=len(prefixes) + 1
        )
        if length == 1:
            freq[freq == 0] = 1
        with np.errstate(divide="ignore"):
            trie.append((pd.Index(prefixes), np.log(freq / max(total_freq, 1))))
    return trie


def _match_words(
    codes: np.ndarray, is_han: np.ndarray, trie: Trie
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return word log probabilities by length and position, and the end offset of each position's longest match."""
    log_probs_by_length = []
    match_ends = np.arange(1, len(codes) + 1)
    starts = np.flatnonzero(is_han)
    nodes = np.zeros_like(starts)
    for length, (prefixes, log_probs) in enumerate(trie, start=1):
        if not len(starts):
            break
        nodes = prefixes.get_indexer(
            nodes * _N_CODE_POINTS + codes[starts + length - 1]
        )
        log_probs_by_length.append(np.full(len(codes), -np.inf))
        log_probs_by_length[-1][starts] = match_log_probs = log_probs[nodes]
        word_starts = starts.compress(match_log_probs > -np.inf)
        match_ends[word_starts] = word_starts + length
        starts, nodes = _filter_arrays(
            (nodes >= 0) & is_han[starts + length], starts, nodes
        )
    return log_probs_by_length, match_ends


def _find_segment_starts(
    log_probs_by_length: list[np.ndarray], match_ends: np.ndarray
) -> np.ndarray:
    """Return a mask of segment starts for the most probable segmentation. Ties prefer the longer first segment."""
    size = len(match_ends)
    # A position that no word spans is always a boundary, so the blocks between such positions are solved in parallel.
    block_ends = (
        np.flatnonzero(np.maximum.accumulate(match_ends) == np.arange(1, size + 1)) + 1
    )
    block_starts = np.concatenate(([0], block_ends[:-1]))

    best_scores = np.zeros(size)
    best_lengths = np.ones(size, np.int64)
    starts = block_starts
    ends = block_ends
    suffix_length = 1
    while len(ends):
        positions = ends - suffix_length
        max_scores = np.full(len(positions), -np.inf)
        for length, log_probs in enumerate(
            log_probs_by_length[:suffix_length], start=1
        ):
            scores = log_probs[positions] + (
                best_scores[positions + length] if length < suffix_length else 0
            )
            best_lengths[positions.compress(scores >= max_scores - _TIE_TOLERANCE)] = (
                length
            )
            max_scores = np.maximum(max_scores, scores)
        best_scores[positions] = max_scores
        starts, ends = _filter_arrays(positions > starts, starts, ends)
        suffix_length += 1

    is_start = np.zeros(size, bool)
    positions, ends = block_starts, block_ends
    while len(positions):
        is_start[positions] = True
        positions = positions + best_lengths[positions]
        positions, ends = _filter_arrays(positions < ends, positions, ends)
    return is_start


def _segment_chunk(texts: Sequence[str], trie: Trie) -> list[str]:
    codes = _to_code_points("\n".join(texts) + "\n")
    is_han = (codes >= _FIRST_HAN) & (codes <= _LAST_HAN)
    boundaries = np.flatnonzero(
        _find_segment_starts(*_match_words(codes, is_han, trie))
        & (is_han | np.roll(is_han, 1))
    )
    segmented = np.insert(codes, boundaries, ord(" ")).tobytes().decode("utf-32-le")
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_offsets = (text_offsets + np.searchsorted(boundaries, text_offsets)).tolist()
    return [
        segmented[start : end - 1] for start, end in zip(text_offsets, text_offsets[1:])
    ]


def segment_han_words(texts: Sequence[str | None], trie: Trie) -> list[str | None]:
    """Insert spaces around each Han word in ``texts``, leaving all other characters unchanged."""
    non_null_texts = np.array(
        [text for text in texts if text is not None], dtype=object
    )
    chunk_ids = np.cumsum([len(text) for text in non_null_texts]) // _CHUNK_SIZE
    chunks = np.split(non_null_texts, np.flatnonzero(np.diff(chunk_ids)) + 1)
    segmented = (text for chunk in chunks for text in _segment_chunk(chunk, trie))
    return [None if text is None else next(segmented) for text in texts]
