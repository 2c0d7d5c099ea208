"""Count SentencePiece BPE tokens, skipping the merge step for words known to encode as a single token."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trendmood.llm import ragged
from trendmood.llm.words import WordIndex, iter_text_chunks, resolve_tokenizer_path

# SentencePiece's whitespace marker.
SPACE_SIGN = "▁"
_MERGE_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class WholeTokens:
    """A SentencePiece model and the pre-tokens verified to encode as a single token.

    A pre-token is a run of spaces followed by all characters up to the next space.
    """

    model: bytes
    pre_tokens: tuple[str, ...]

    @classmethod
    def prove(cls, name: str) -> "WholeTokens":
        """Encode each space-prefixed vocabulary piece in isolation and keep those that encode to their own ID.

        Vocabulary membership is not enough, because BPE merges may segment a piece differently. Raises ``ValueError``
        unless pre-tokens can be counted independently: no token may span two pre-tokens, and normalization may only
        mark spaces.
        """
        model = resolve_tokenizer_path(name).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        probe = "  Ａ\tﬁ\n é "
        if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_SIGN):
            raise ValueError(
                f"{name} rewrites its input, so its pre-tokens cannot be counted one by one."
            )
        if (
            any(re.search(f"[^{SPACE_SIGN}]{SPACE_SIGN}", piece) for piece in pieces)
            or SPACE_SIGN not in pieces
        ):
            raise ValueError(f"The tokens of {name} do not end at spaces.")

        candidates = {
            token_id: piece.replace(SPACE_SIGN, " ")
            for token_id, piece in enumerate(pieces)
            if piece[0] == SPACE_SIGN
        }
        encoded = _encode_pre_tokens(processor, list(candidates.values()))
        return cls(
            model,
            tuple(
                text
                for (token_id, text), ids in zip(candidates.items(), encoded)
                if ids == [token_id]
            ),
        )


def count_tokens(docs: DataFrame, whole_tokens: WholeTokens) -> DataFrame:
    """Add ``n_tokens``, the length of SentencePiece's encoding of the full ``text``, excluding BOS and EOS tokens.

    Returns one row per input row, including duplicates. Null or empty texts have zero tokens, and there is no limit
    on text length. No shuffle is needed, and each task encodes a pre-token missing from ``whole_tokens`` only once.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (whole_tokens.model, whole_tokens.pre_tokens)
    )

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(*model_broadcast.value)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [counter.count(chunk) for chunk in iter_text_chunks(texts)]
                )
            )

    return docs.withColumn("n_tokens", count_tokens_udf("text"))


def _encode_pre_tokens(
    processor: SentencePieceProcessor, pre_tokens: list[str]
) -> list[list[int]]:
    """Encode pre-tokens without their first space, which SentencePiece adds back unless the input is empty."""
    encoded = processor.encode(
        [pre_token[1:] for pre_token in pre_tokens], num_threads=1
    )
    space_ids = [processor.piece_to_id(SPACE_SIGN)]
    return [ids or space_ids for ids in encoded]


def _split_pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalize texts as the model does, and return their flattened pre-tokens with each text's bounds."""
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    text_bytes, text_bounds = ragged.from_binary_array(
        pc.binary_join_element_wise(
            prefix, pc.replace_substring(texts, SPACE_SIGN, " "), ""
        )
    )
    is_space = text_bytes == ord(" ")
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return ragged.to_binary_array(text_bytes, bounds).view(
        pa.string()
    ), np.searchsorted(bounds, text_bounds)


class _TokenCounter:
    """Per-task token counter that holds the model and caches the counts of previously encoded pre-tokens."""

    def __init__(self, model: bytes, whole_tokens: tuple[str, ...]):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._whole = pa.array(whole_tokens, pa.string())
        self._index = WordIndex()
        self._counts = np.zeros(0, np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, bounds = _split_pre_tokens(texts)
        needs_merging = ~pc.is_in(pre_tokens, self._whole).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(pre_tokens), np.int64)
        counts[needs_merging] = self._merge(pre_tokens.filter(needs_merging))
        return ragged.segment_sums(counts, bounds)

    def _merge(self, pre_tokens: pa.Array) -> np.ndarray:
        indices, n_cached, uncached = self._index.number(pre_tokens)
        counts = [self._counts[:n_cached]]
        for start in range(0, len(uncached), _MERGE_BATCH_SIZE):
            batch = uncached[start : start + _MERGE_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            counts.append(
                np.fromiter(
                    map(len, _encode_pre_tokens(self._processor, batch)), np.int64
                )
            )
        self._counts = np.concatenate(counts)
        return self._counts[indices]
