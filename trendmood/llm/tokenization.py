"""Document tokenization using the Hugging Face tokenizers library."""

import os
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendmood.llm import ragged
from trendmood.llm.words import (
    WordTokenCache,
    WordIndex,
    iter_text_chunks,
    resolve_tokenizer_path,
)

_CHUNK_BYTES = 4 * 2**20
_ENCODE_BATCH_SIZE = 64
# Covers every printable character between letters, plus scripts and whitespace that tokenizers handle differently.
_PROBE_TEXT = (
    "".join(f"Ab{char}cd s{char}{char} " for char in string.printable)
    + "It's  Ünï ΟΔΟΣ é 天气\xa0x"
)


def load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_id_dtype(vocabulary_size: int) -> str:
    """Return the NumPy dtype used to pack token ids."""
    return "<u2" if vocabulary_size <= 2**16 else "<u4"


def tokenize(docs: DataFrame, tokenizer: Tokenizer, eos_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids``: the full text's token ids without added special tokens, followed by ``eos_id``.

    The ids are packed into bytes using :func:`token_id_dtype`. Each input row produces one output row, and a null or
    empty text yields only ``eos_id``. If a probe text shows that the tokenizer ignores case and whitespace, each task
    tokenizes a distinct word only once and caches the result. Otherwise, texts are passed to the tokenizer unchanged.
    """
    tokenizer_json = tokenizer.to_str()
    packed_type = token_id_dtype(tokenizer.get_vocab_size())
    use_word_cache = (
        _WordEncoder(tokenizer).encode(pa.array([_PROBE_TEXT]))[0].tolist()
        == _encode_texts(tokenizer, [_PROBE_TEXT])[0]
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("binary")
    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        task_tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        encoder = _WordEncoder(task_tokenizer)
        for texts in batches:
            for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
                ids, bounds = (
                    encoder.encode(chunk)
                    if use_word_cache
                    else _flatten(_encode_texts(task_tokenizer, chunk.to_pylist()))
                )
                ids_with_eos = np.insert(ids.astype(packed_type), bounds[1:], eos_id)
                yield ragged.to_binary_array(
                    ids_with_eos, bounds + np.arange(len(bounds))
                )

    return docs.select("doc_id", tokenize_batches("text").alias("ids"))


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
        )
    ]


def _flatten(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = ragged.lengths_to_bounds(
        np.fromiter(map(len, sequences), np.int64, len(sequences))
    )
    return np.fromiter(chain.from_iterable(sequences), np.int32, bounds[-1]), bounds


def _split_after_letters(
    texts: pa.Array, no_split_bytes: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, and where an ASCII letter precedes an ASCII non-letter not in ``no_split_bytes``."""
    data, text_bounds = ragged.from_binary_array(texts)
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    ends_word = ~is_letter & (data < 0x80)
    for byte in no_split_bytes:
        ends_word &= data != byte

    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[:-1] | (is_letter[:-1] & ends_word[1:])
    is_start[text_bounds] = True
    is_start = is_start[:-1] & ~is_space
    is_word_byte = ~is_space
    word_bytes = data[is_word_byte]
    words = ragged.to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes))
    )
    return words.view(pa.string()), np.searchsorted(
        np.flatnonzero(is_start), text_bounds
    )


class _WordEncoder:
    """Encodes texts word by word, caching the token ids of each word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._index = WordIndex()
        self._known = WordTokenCache()
        # Added tokens are matched verbatim, so splitting must not break one and lowercasing must not create one.
        self._added = [
            token.content.lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._uncut = bytes(
            set("".join(self._added).encode()) - set(string.ascii_letters.encode())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        normalized = pc.ascii_lower(texts)
        all_bytes = ragged.from_binary_array(normalized)[0].tobytes()
        for token in self._added:
            if token.encode() in all_bytes:
                normalized = pc.if_else(
                    pc.match_substring(normalized, token), texts, normalized
                )
        words, bounds = _split_after_letters(normalized, self._uncut)
        slots, first_new_slot, new_words = self._index.number(words)
        self._known.put(first_new_slot, *_flatten(self._encode_new(new_words)))
        return self._known.spell(slots, bounds)

    def _encode_new(self, words: pa.Array) -> list[list[int]]:
        """Encode uncached words. Words containing only a-z are already pre-tokens and go directly to the model."""
        is_pretoken = pc.and_(
            pc.ascii_is_alpha(words), pc.ascii_is_lower(words)
        ).to_numpy(zero_copy_only=False)
        words, tokenize_word = (
            words.to_numpy(zero_copy_only=False),
            self._tokenizer.model.tokenize,
        )
        fallback_ids = iter(
            _encode_texts(self._tokenizer, words[~is_pretoken].tolist())
        )
        return [
            (
                [token.id for token in tokenize_word(word)]
                if pretokenized
                else next(fallback_ids)
            )
            for word, pretokenized in zip(words, is_pretoken)
        ]
