"""Byte-level BPE implemented with Spark higher-order functions, matching the output of tiktoken.

Merging is by far the most expensive step, and words repeat. Each task therefore dictionary-encodes its documents,
emitting one row per distinct word before the first document that uses it. Spark applies the merges to those rows,
and each document's token ids are then assembled from those of its words. Everything runs in one stage, so there is
no shuffle, frequent words cause no skew, and a failed task can simply be retried. Words are also split at
boundaries that no merge can cross, because the resulting pieces repeat more often than whole words.
"""

import base64
import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmood.llm import ragged
from trendmood.llm.frames import PassthroughColumns, let
from trendmood.llm.words import (
    WordTokenCache,
    WordIndex,
    releases_memory,
    resolve_tokenizer_path,
)

# Pre-tokenization pattern for the public 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# For words of at least this many bytes, it is cheaper to apply all merges of one rank in a single step.
LONG_WORD_BYTES = 512
_CHUNK_WORDS = 400_000
# Masks over the two bytes on each side of a token boundary, one per combination of single- and multi-byte tokens.
_BOUNDARY_MASKS = 0x00FFFF00, 0x00FFFFFF, 0xFFFFFF00, 0xFFFFFFFF


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary. A token's index in ``pieces`` is both its id and its merge rank."""

    pieces: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, name: str, pattern: str = SPLIT_PATTERN) -> "ByteVocabulary":
        """Read a .tiktoken file, where each line holds a base64-encoded token and its rank."""
        lines = map(
            bytes.split,
            filter(None, resolve_tokenizer_path(name).read_bytes().splitlines()),
        )
        pieces_by_rank = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        return cls(
            tuple(pieces_by_rank[rank] for rank in range(len(pieces_by_rank))), pattern
        )

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Mapping from each mergeable pair of token ids to the id of the merged token.

        A token only forms if no merge has crossed its boundaries, so its bytes merge exactly as they would in
        isolation. Of all ways to split it in two, only the final merge of that sequence can therefore apply.
        """
        ranks, merges = self.ranks, {}
        for rank, piece in enumerate(self.pieces):
            parts = [piece[pos : pos + 1] for pos in range(len(piece))]
            while len(parts) > 2:
                pair_ranks = [
                    ranks.get(left + right, rank) for left, right in pairwise(parts)
                ]
                pos = pair_ranks.index(min(pair_ranks))
                if pair_ranks[pos] >= rank:
                    raise ValueError(
                        f"The token {piece!r} is not a merge of two earlier tokens."
                    )
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 2:
                merges[ranks[parts[0]], ranks[parts[1]]] = rank
        return merges

    @cached_property
    def seams(self) -> list[np.ndarray]:
        """Byte patterns around the token boundaries that a merge can cross, for each of ``_BOUNDARY_MASKS``."""
        patterns_by_mask = [set() for _ in _BOUNDARY_MASKS]
        for left, right in (
            (self.pieces[left][-2:], self.pieces[right][:2])
            for left, right in self.merges
        ):
            patterns_by_mask[2 * len(left) + len(right) - 3].add(
                int.from_bytes(left + right.ljust(2, b"\0"))
            )
        return [np.array(sorted(patterns), np.uint32) for patterns in patterns_by_mask]


def encode(
    docs: DataFrame, vocabulary: ByteVocabulary, with_bytes: bool = False
) -> DataFrame:
    """Replace the column ``text`` with ``ids``, an array of token ids. Special tokens are treated as plain text.

    ``with_bytes`` adds ``id_bytes``, the same ids packed as little-endian unsigned 32-bit integers.

    Each input row produces one output row, including duplicates, and null or empty text produces an empty array.
    Texts and words may have any length. Merges of equal rank are applied left to right. Letters and digits include
    those added after the JVM's Unicode version.
    """
    result_schema = StructType.fromDDL(
        "ids array<int>" + ", id_bytes binary" * with_bytes
    )
    passthrough = PassthroughColumns(docs, ["text", *result_schema.names])
    words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(java_pattern(vocabulary.pattern)), 0
    )
    pretokenized = docs.select(*passthrough.hidden, words.alias("words"))

    passthrough_schema = pretokenized.drop("words").schema.toNullable()
    intermediate_schema = StructType.fromDDL(
        "slots binary, slot int, word array<smallint>"
    )
    encoded = pretokenized.mapInArrow(
        partial(_dictionary_encode_words, vocabulary.seams),
        StructType([*passthrough_schema, *intermediate_schema]),
    )
    merged = encoded.withColumn("word", merge_bytes(F.col("word"), vocabulary))
    tokenized = merged.mapInArrow(
        partial(_assemble_document_tokens, with_bytes),
        StructType([*passthrough_schema, *result_schema]),
    )
    return tokenized.select(*passthrough.restored, *result_schema.names)


def decode(ids: Column, vocabulary: ByteVocabulary) -> Column:
    """Decode token ``ids`` to bytes. A null array decodes to null, and a null or unknown id to U+FFFD.

    Spark strings are raw bytes, so the binary pieces are joined as strings in one pass. A fold would copy repeatedly.
    """
    pieces = _large_literal(
        [base64.b64encode(piece).decode() for piece in vocabulary.pieces],
        "array<binary>",
    )
    decoded_pieces = F.transform(
        ids, lambda token: F.get(pieces.cast("array<string>"), token)
    )
    return F.array_join(decoded_pieces, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


def merge_bytes(word: Column, vocabulary: ByteVocabulary) -> Column:
    """Apply BPE merges to a word, given as an array of byte values, and return its token ids."""
    sentinel = 2 ** len(vocabulary.pieces).bit_length() - 1
    byte_ids = _large_literal(
        [vocabulary.ranks[bytes([value])] for value in range(256)], "array<bigint>"
    )

    # Spark map lookups are linear scans, so hash the rank map into buckets of about one entry. The bucket and
    # the right id together determine the left id, which therefore need not be part of the key.
    hash_multiplier = 40503
    buckets = [{} for _ in range(sentinel + 1)]
    for (left, right), rank in vocabulary.merges.items():
        buckets[(left + right * hash_multiplier) & sentinel][right] = rank

    def lookup_rank(rank_map: Column, left: Column, right: Column) -> Column:
        return F.coalesce(
            rank_map[(left + right * hash_multiplier).bitwiseAND(sentinel)][right],
            F.lit(sentinel),
        )

    def apply_merges(rank_map: Column) -> Column:
        merge_args = (
            F.transform(word, lambda value: byte_ids[value]),
            partial(lookup_rank, rank_map),
            sentinel,
        )
        is_short = F.size(word) < LONG_WORD_BYTES
        return F.when(is_short, _merge_one_by_one(*merge_args)).otherwise(
            _merge_rank_by_rank(*merge_args)
        )

    rank_map = _large_literal(buckets, "array<map<string,bigint>>").cast(
        "array<map<bigint,bigint>>"
    )
    return F.when(word.isNotNull(), let(rank_map, apply_merges).cast("array<int>"))


@cache
def java_pattern(pattern: str) -> str:
    """Convert a split pattern to a Java regex, adding the letters and numbers missing from the JVM's Unicode tables.

    Java 17 uses Unicode 13 and would treat thousands of newer letters as punctuation. Arrow's tables classify those.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(map(chr, code_points), pa.string(), size=len(code_points))
    for char_class, is_member in (
        (r"\p{L}", pc.utf8_is_alpha),
        (r"\p{N}", pc.utf8_is_numeric),
    ):
        members = code_points[is_member(characters).to_numpy(zero_copy_only=False)]
        runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
        ranges = "".join(rf"\x{{{run[0]:X}}}-\x{{{run[-1]:X}}}" for run in runs)
        pattern = pattern.replace(char_class, rf"[{char_class}[\p{{Cn}}&&[{ranges}]]]")
    return f"(?U){pattern}"


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large constant from a single JSON string, which the optimizer constant-folds into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _merge_one_by_one(ids: Column, lookup_rank, sentinel: int) -> Column:
    """Apply the lowest-ranked merge at each step, recomputing ranks only for the two affected pairs.

    Each cell packs, from high bits to low, the rank of merging with the next cell, the token id, and room for its
    position, so the minimum cell identifies the best merge. Both ends are padded with a sentinel cell.
    """
    position_bits = LONG_WORD_BYTES.bit_length()
    rank_shift = position_bits + sentinel.bit_length()

    def pack_cell(token: Column, next_token: Column) -> Column:
        return F.shiftleft(lookup_rank(token, next_token), rank_shift).bitwiseOR(
            F.shiftleft(token, position_bits)
        )

    def unpack_token(cell: Column) -> Column:
        return F.shiftright(cell, position_bits).bitwiseAND(sentinel)

    def init_cells(padded_ids: Column) -> Column:
        return F.transform(
            padded_ids, lambda token, pos: pack_cell(token, F.get(padded_ids, pos + 1))
        )

    def apply_merge(cells: Column, best: Column) -> Column:
        merged_token = F.shiftright(best, rank_shift)
        pos = best.bitwiseAND(2**position_bits - 1).cast("int")
        prev_token = unpack_token(F.element_at(cells, pos))
        next_token = unpack_token(cells[pos + 2])
        new_cells = F.array(
            pack_cell(prev_token, merged_token), pack_cell(merged_token, next_token)
        )
        return F.flatten(
            F.array(
                F.slice(cells, 1, pos - 1),
                new_cells,
                F.slice(cells, pos + 3, LONG_WORD_BYTES),
            )
        )

    def merge_step(cells: Column, _: Column) -> Column:
        # Inside a higher-order function, array_position and concat are several times slower than this approach.
        best = F.array_min(F.transform(cells, lambda cell, pos: cell.bitwiseOR(pos)))
        is_done = F.array_min(cells) >= sentinel << rank_shift
        return F.when(is_done, cells).otherwise(let(best, partial(apply_merge, cells)))

    def extract_tokens(cells: Column) -> Column:
        return F.transform(F.slice(cells, 2, F.size(cells) - 2), unpack_token)

    padding = F.array(F.lit(sentinel).cast("bigint"))
    return let(
        ids,
        lambda tokens: F.aggregate(
            tokens,
            let(F.flatten(F.array(padding, tokens, padding)), init_cells),
            merge_step,
            extract_tokens,
        ),
    )


def _merge_rank_by_rank(ids: Column, lookup_rank, sentinel: int) -> Column:
    """Merge every occurrence of the lowest-ranked pair at each step.

    The vocabulary size bounds the number of steps that do any work. The result matches merging one pair at a time,
    because a merge only creates pairs of higher rank.
    """

    def build_state(tokens: Column) -> Column:
        pair_ranks = F.transform(
            tokens, lambda token, pos: lookup_rank(token, F.get(tokens, pos + 1))
        )
        return let(
            pair_ranks,
            lambda ranks: F.struct(
                tokens.alias("tokens"),
                F.array_min(ranks).alias("best"),
                F.array_position(ranks, F.array_min(ranks)).cast("int").alias("place"),
            ),
        )

    def serialize(tokens: Column) -> Column:
        return F.concat(
            F.lit(" "), F.array_join(tokens.cast("array<string>"), " , "), F.lit(" ")
        )

    def merge_step(state: Column, _: Column) -> Column:
        pair = F.slice(state["tokens"], state["place"], 2)
        merged = F.replace(
            serialize(state["tokens"]),
            serialize(pair),
            serialize(F.array(state["best"])),
        )
        next_state = let(F.split(merged, ",").cast("array<bigint>"), build_state)
        return F.when(state["best"] == sentinel, state).otherwise(next_state)

    return let(
        ids,
        lambda tokens: F.aggregate(
            F.slice(tokens, 1, sentinel), let(tokens, build_state), merge_step
        )["tokens"],
    )


def _split_at_merge_boundaries(
    words: pa.Array, seams: list[np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split words at boundaries that no merge can cross. Return the pieces and each word's offsets into them."""
    data, word_bounds = ragged.from_binary_array(words)
    byte_windows = np.ndarray(len(data) + 1, ">u4", np.pad(data, 2), strides=1).astype(
        np.uint32
    )
    may_merge = np.zeros(len(byte_windows), bool)
    for mask, patterns in zip(_BOUNDARY_MASKS, seams):
        may_merge |= pc.is_in(byte_windows & mask, pa.array(patterns)).to_numpy(
            zero_copy_only=False
        )
    may_merge[word_bounds] = False
    split_points = np.flatnonzero(~may_merge)
    return ragged.to_binary_array(data, split_points), np.searchsorted(
        split_points, word_bounds
    )


@releases_memory
def _dictionary_encode_words(
    seams: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield alternating batches of new words with their dictionary index (``slot``) and documents with ``slots``."""
    index, word_cache = WordIndex(), WordTokenCache()
    for batch in batches:
        n_words = pc.list_value_length(batch["words"]).to_numpy()
        for chunk in ragged.chunk_by_weight(n_words, _CHUNK_WORDS):
            words = batch["words"][chunk].flatten().dictionary_encode()
            passthrough = batch[chunk].drop_columns("words")
            pieces, piece_bounds = _split_at_merge_boundaries(words.dictionary, seams)
            slots, first_new_slot, new_words = index.number(pieces)
            word_cache.put(0, slots, piece_bounds)
            document_slots = word_cache.spell(
                words.indices.to_numpy(), ragged.lengths_to_bounds(n_words[chunk])
            )

            values, bounds = ragged.from_binary_array(new_words)
            word_columns = {
                "slot": pa.array(
                    np.arange(
                        first_new_slot, first_new_slot + len(new_words), dtype=np.int32
                    )
                ),
                "word": ragged.to_list_array(values.astype(np.int16), bounds),
            }
            document_columns = dict(zip(passthrough.schema.names, passthrough.columns))
            document_columns["slots"] = ragged.to_binary_array(*document_slots)
            columns = document_columns | word_columns
            for populated_columns, n_rows in (
                (word_columns, len(new_words)),
                (document_columns, len(n_words[chunk])),
            ):
                null_columns = {
                    name: pa.nulls(n_rows, column.type)
                    for name, column in columns.items()
                }
                yield pa.record_batch(null_columns | populated_columns)


@releases_memory
def _assemble_document_tokens(
    with_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_cache = WordTokenCache()
    for batch in batches:
        is_word = batch["slot"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in pairwise(ragged.run_bounds(is_word).tolist()):
            rows = batch[start:end]
            if is_word[start]:
                token_cache.put(
                    rows["slot"][0].as_py(), *ragged.from_list_array(rows["word"])
                )
            else:
                ids, bounds = token_cache.spell(
                    *ragged.from_binary_array(rows["slots"], np.int32)
                )
                rows = rows.append_column(
                    "ids", ragged.to_list_array(ids, bounds)
                ).drop_columns(["slots", "slot", "word"])
                if with_bytes:
                    rows = rows.append_column(
                        "id_bytes", ragged.to_binary_array(ids.astype("<u4"), bounds)
                    )
                yield rows
