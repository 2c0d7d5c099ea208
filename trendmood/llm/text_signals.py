"""What can be measured about a text's quality without knowing its language, for a batch of texts inside a task."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendmood.llm import ragged
from trendmood.llm.words import hash_words, mix_uint64, split_words

SPACE, LOWER, UPPER, DIGIT, STOP, PAUSE, BANG, SYMBOL = range(8)
LETTER = [LOWER, UPPER]
MARK = [STOP, PAUSE, BANG, SYMBOL]

# The punctuation of ordinary prose.
_PUNCTUATION = {STOP: ".?…。？", PAUSE: ",;:'\"()-–—‘’“”«»¿，、；：", BANG: "!¡！"}
_CLASS_BY_CATEGORY = {"L": LOWER, "M": LOWER, "N": DIGIT, "Z": SPACE}
# Code points from here on are mostly ideographs.
_CODE_POINT_LIMIT = 0x20000
# Below these sizes, shares of words and of characters say nothing, except those of symbols and marks.
_MIN_WORDS, _MIN_CHARACTERS = 12, 100
_BINS = 16
# So many bits of a hash tell the words of one text apart.
_WORD_BITS = 40


def character_classes() -> np.ndarray:
    """The class of every code point. Letters without case count as lower case."""
    categories = map(unicodedata.category, map(chr, range(_CODE_POINT_LIMIT + 1)))
    classes = np.array(
        [
            UPPER if own == "Lu" else _CLASS_BY_CATEGORY.get(own[0], SYMBOL)
            for own in categories
        ],
        np.uint8,
    )
    for own, characters in {SPACE: "\t\n\v\f\r", **_PUNCTUATION}.items():
        classes[list(map(ord, characters))] = own
    return classes


class TextProfile:
    """The words of some texts, and the counts of their trigrams of character classes."""

    def __init__(self, texts: pa.Array, classes: np.ndarray):
        words, self._bounds = split_words(texts)
        self.n_words = np.diff(self._bounds)
        self._owners = ragged.parent_indices(self._bounds)
        self._hashes = hash_words(words)
        self._n_short = ragged.segment_sums(
            pc.utf8_length(words).to_numpy() <= 3, self._bounds
        )

        padded = pc.binary_join_element_wise(texts, "  ", "")
        points = np.frombuffer(
            str(ragged.from_binary_array(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        own = np.pad(classes.take(points, mode="clip"), (2, 0)).astype(np.uint16)
        trigrams = own[:-2] << 6 | own[1:-1] << 3 | own[2:]
        ends = np.cumsum(pc.utf8_length(padded).to_numpy())
        self._trigrams = np.stack(
            [np.bincount(part, minlength=512) for part in np.split(trigrams, ends[:-1])]
        )

    def signals(self) -> dict[str, np.ndarray]:
        """Shares between 0 and 1, by name. NaN where a text is too short to tell.

        Symbols and marks tell in a short text too. One is let pass there, as a full stop alone would be a large share.
        """
        triples = self._trigrams.reshape(-1, 8, 8, 8)
        pairs = triples.sum(axis=1)
        singles = pairs.sum(axis=1)

        def followed(first: list[int], second: list[int]) -> np.ndarray:
            return pairs[:, first][:, :, second].sum(axis=(1, 2))

        n_visible = singles[:, 1:].sum(axis=1)
        is_short = (n_visible > 0) & (n_visible < _MIN_CHARACTERS)
        characters = np.where(n_visible >= _MIN_CHARACTERS, n_visible, np.nan)
        words = np.where(self.n_words >= _MIN_WORDS, self.n_words, np.nan)

        def mark_share(
            counts: np.ndarray, sizes: np.ndarray, min_size: int
        ) -> np.ndarray:
            counted = np.select(
                [sizes >= min_size, is_short], [counts, (counts - 1).clip(0)], np.nan
            )
            return counted / sizes.clip(1)

        previous = np.roll(self._hashes, 1)
        previous[self._bounds[:-1][self.n_words > 0]] = 0
        word_owners, _, word_counts = self._tally(self._hashes, _WORD_BITS)
        pair_owners = self._tally(mix_uint64(previous) + self._hashes, _WORD_BITS)[0]
        commonest = np.zeros(len(words), np.int64)
        np.maximum.at(commonest, word_owners, word_counts)
        return {
            "letters": singles[:, LETTER].sum(axis=1) / characters,
            "capitals": singles[:, UPPER] / characters,
            "symbols": mark_share(
                singles[:, [BANG, SYMBOL]].sum(axis=1), n_visible, _MIN_CHARACTERS
            ),
            "doubled_marks": mark_share(
                followed(MARK, MARK), n_visible, _MIN_CHARACTERS
            ),
            "marked_words": mark_share(
                followed(MARK, [SPACE]), self.n_words, _MIN_WORDS
            ),
            "loose_marks": mark_share(
                followed([SPACE], MARK), self.n_words, _MIN_WORDS
            ),
            "running_words": triples[:, LOWER, SPACE, LOWER] / words,
            "short_words": (
                self._n_short - triples[:, SPACE, MARK, SPACE].sum(axis=1)
            ).clip(0)
            / words,
            "stutters": ragged.segment_sums(self._hashes == previous, self._bounds)
            / words,
            "commonest_word": commonest / words,
            "distinct_words": np.bincount(word_owners, minlength=len(words)) / words,
            "single_words": np.bincount(word_owners, word_counts == 1, len(words))
            / words,
            "distinct_pairs": np.bincount(pair_owners, minlength=len(words)) / words,
        }

    def features(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sparse vectors as text numbers, slots below ``2 ** bits`` and values.

        They hold the words, the trigrams of character classes, and the bin of each signal, with one for unknown.
        Words and trigrams weigh the root of their share, so that each group has length 1 however long the text is.
        """
        word_owners, word_slots, word_counts = self._tally(self._hashes, bits)
        shape_owners, shapes = np.nonzero(self._trigrams)
        shape_shares = (
            self._trigrams[shape_owners, shapes]
            / self._trigrams.sum(axis=1)[shape_owners]
        )
        signals = np.stack(list(self.signals().values()), axis=1)
        signal_owners, which = np.indices(signals.shape).reshape(2, -1)
        bins = (
            np.nan_to_num(np.sqrt(signals.clip(0, 0.999)) * _BINS, nan=_BINS)
            .astype(np.int64)
            .ravel()
        )

        others = np.concatenate([shapes, 512 + which * (_BINS + 1) + bins]).astype(
            np.uint64
        ) + np.uint64(1)
        return (
            np.concatenate([word_owners, shape_owners, signal_owners]),
            np.concatenate(
                [word_slots, mix_uint64(others) >> np.uint64(64 - bits)]
            ).astype(np.int32),
            np.sqrt(
                np.concatenate(
                    [
                        word_counts / self.n_words[word_owners],
                        shape_shares,
                        np.full(len(bins), 0.25),
                    ]
                )
            ),
        )

    def _tally(
        self, hashes: np.ndarray, bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the values of the first ``bits`` of a hash per word: text numbers, values and counts."""
        keys = np.sort(
            self._owners.astype(np.uint64) << np.uint64(bits)
            | hashes >> np.uint64(64 - bits)
        )
        bounds = ragged.run_bounds(keys)
        keys = keys[bounds[:-1]]
        return (
            (keys >> np.uint64(bits)).astype(np.int64),
            keys & np.uint64(2**bits - 1),
            np.diff(bounds),
        )
