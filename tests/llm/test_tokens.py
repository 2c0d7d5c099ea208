"""Tests for byte-level BPE, token counts and the token store against the reference tokenizer libraries."""

import heapq
import random
import string
import sys
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    prose,
    table,
    add_conflicting_columns,
    write_table,
)
from trendmood.llm import byte_bpe, queries, ragged, words
from trendmood.llm.huffman import HuffmanCode, compute_code_lengths
from trendmood.llm.token_counts import WholeTokens, count_tokens
from trendmood.llm.token_store import read_token_store, write_token_store
from trendmood.llm.tokenization import load_tokenizer, tokenize

IDS = "doc_id bigint, ids array<int>"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS)) + string.printable
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=60)) for _ in range(300)),
        *("".join(rng.choices("etaoinsh", k=size)) for size in (511, 512, 1500)),
        "a" * 100_001,
        "\U00031350's \U000105c0're a\u1c89'll 1\U00011f50't \U0001fae8's \U000e0fff'd",
        prose(rng, 30_000),
    ]


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory) -> str:
    return write_table(
        tmp_path_factory.mktemp("texts"),
        "documents",
        list(enumerate(texts))[::-1],
        TEXTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def vocabulary() -> byte_bpe.ByteVocabulary:
    return byte_bpe.ByteVocabulary.load(queries.BYTE_VOCABULARY)


def test_byte_bpe_matches_tiktoken_and_round_trips(spark, texts, data_dir):
    expected = []
    for doc_id, text in enumerate(texts):
        ids = brute_force.byte_encoding().encode_ordinary(text or "")
        digests = map(
            brute_force.sha256, (brute_force.pack_ids(ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)


def test_byte_bpe_preserves_columns_and_handles_word_index_overflow(spark, monkeypatch):
    monkeypatch.setattr(words, "INDEX_BYTES", 30)
    monkeypatch.setattr(byte_bpe, "_CHUNK_WORDS", 3)
    vocab_name = "byte_bpe_multi_50k.tiktoken"
    docs = add_conflicting_columns(
        table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], TEXTS_SCHEMA),
        "IDS",
    )
    encoded = byte_bpe.encode(docs, byte_bpe.ByteVocabulary.load(vocab_name))
    assert encoded.columns == ["doc_id", *CONFLICTING_COLUMNS, "ids"]
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    expected = [
        brute_force.byte_encoding(vocab_name).encode_ordinary(text or "")
        for text in EDGE_CASE_TEXTS * 2
    ]
    assert [tuple(row) for row in encoded.collect()] == [
        (None, *["extra"] * len(CONFLICTING_COLUMNS), ids) for ids in expected
    ]


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_character_classes_match_tiktoken_for_every_code_point(spark, pattern):
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    matcher = tiktoken.Encoding(
        "matches", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matches = F.regexp_extract_all("text", F.lit(byte_bpe.java_pattern(pattern)), 0)
    actual = (
        table(spark, [(1, text)], TEXTS_SCHEMA)
        .select(F.array_join(matches, ""))
        .first()[0]
    )
    assert not set(actual) ^ set(bytes(matcher.encode_ordinary(text)).decode())


def test_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    df = table(spark, [(1, [64, None, -1, 10**6]), (2, None), (3, [])], IDS)
    decoded = df.select(
        byte_bpe.decode(F.col("ids"), vocabulary).alias("data")
    ).collect()
    assert [row.data for row in decoded] == ["a���".encode(), None, b""]


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        assert byte_bpe.ByteVocabulary(
            (*(bytes([value]) for value in range(256)), b"abc")
        ).merges


def test_token_counts_match_sentencepiece(spark, texts, data_dir):
    counts = [len(brute_force.piece_model().encode(text or "")) for text in texts]
    expected = [
        (doc_id, len((texts[doc_id] or "").encode()), n, n > 4096)
        for doc_id, n in enumerate(counts)
    ]
    assert_same_rows(queries.document_token_counts(spark, data_dir), expected)


def test_only_verified_whole_tokens_bypass_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(words, "INDEX_BYTES", 0)
    whole_tokens = WholeTokens.prove(queries.PIECE_VOCABULARY)
    assert {" the", " "} <= set(
        whole_tokens.pre_tokens
    ) and " thethe" not in whole_tokens.pre_tokens
    docs = add_conflicting_columns(
        table(spark, [(None, "the thethe")] * 2, TEXTS_SCHEMA), "n_tokens"
    )
    assert [row.n_tokens for row in count_tokens(docs, whole_tokens).collect()] == [
        3,
        3,
    ]
    assert (
        count_tokens(docs, WholeTokens(whole_tokens.model, (" thethe",)))
        .first()
        .n_tokens
        == 2
    )


def test_token_store_round_trip_matches_reference_tokenizer(spark, texts, data_dir):
    sequences = [
        ids + [queries.END_ID]
        for ids in brute_force.encode_with_reference_tokenizer(texts)
    ]
    offsets = list(accumulate(map(len, sequences), initial=0))
    expected = [
        (i, offsets[i], len(ids), zlib.crc32(brute_force.pack_ids(ids)))
        for i, ids in enumerate(sequences)
    ]
    assert_same_rows(queries.token_store_round_trip(spark, data_dir), expected)


def test_whitespace_preserving_tokenizer_receives_unsplit_texts(spark):
    docs = add_conflicting_columns(
        table(spark, list(enumerate(EDGE_CASE_TEXTS)), TEXTS_SCHEMA), "ids"
    )
    rows = sorted(tokenize(docs, load_tokenizer("byte_bpe_50k.json"), 7).collect())
    expected = [
        ids + [7]
        for ids in brute_force.encode_with_reference_tokenizer(
            EDGE_CASE_TEXTS, "byte_bpe_50k.json"
        )
    ]
    assert [np.frombuffer(row.ids, "<u2").tolist() for row in rows] == expected


def test_token_store_is_sorted_compressed_and_supports_random_access(spark, tmp_path):
    rng = np.random.default_rng(2)
    path = str(tmp_path / "store")
    rows = [
        (doc_id, (rng.zipf(1.5, rng.integers(60)) % 70_000).tolist())
        for doc_id in range(-5, 60)
    ]
    rows += [(7, rows[12][1]), (61, None), (None, [1, 2])]
    write_token_store(
        add_conflicting_columns(table(spark, rows[::-1], IDS), "n_tokens"),
        path,
        70_000,
        n_shards=4,
        block_ids=8,
    )

    shards = [
        pq.read_table(file)
        for file in sorted(tmp_path.glob("store/documents/shard=*/*.parquet"))
    ]
    expected = sorted((doc_id, ids or []) for doc_id, ids in rows if doc_id is not None)
    stream = [token for _, ids in expected for token in ids]
    assert len(shards) == 4 and [
        i for shard in shards for i in shard["doc_id"].to_pylist()
    ] == [i for i, _ in expected]
    assert sum(
        len(bits) for shard in shards for bits in shard["bits"].to_pylist()
    ) < 0.7 * len(stream)
    assert (
        sorted((row.doc_id, row.ids) for row in read_token_store(spark, path).collect())
        == expected
    )
    for start, end in ((101, 102), (203, 777)):
        range_rows = (
            read_token_store(spark, path, start, end).orderBy("start").collect()
        )
        assert (
            range_rows[0].start == start
            and [token for row in range_rows for token in row.ids] == stream[start:end]
        )


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_length_limited_code_is_optimal(max_bits):
    counts = np.array([1, 1, 2, 4, 9, 30])
    feasible = (
        lengths
        for lengths in product(range(1, max_bits + 1), repeat=6)
        if sum(2.0**-n for n in lengths) <= 1
    )
    assert compute_code_lengths(counts, max_bits) @ counts == min(
        counts @ lengths for lengths in feasible
    )


def test_encoded_size_matches_huffman_when_length_limit_is_not_binding():
    counts = np.random.default_rng(3).integers(1, 1000, 200)
    heap, n_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        n_bits += merged
        heapq.heappush(heap, merged)
    assert compute_code_lengths(counts, 24) @ counts == n_bits


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=30), min_size=1, max_size=8),
    st.sampled_from([6, 9, 20]),
)
def test_each_block_decodes_independently(sequences, max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits), block_ids=4)
    data, offsets, checkpoints = code.encode(
        *ragged.from_list_array(pa.array(sequences, pa.list_(pa.int32())))
    )
    blocks = [
        (8 * offsets[i], seq[j : j + 4])
        for i, seq in enumerate(sequences)
        for j in range(0, len(seq), 4)
    ]
    assert len(blocks) == len(checkpoints) and code.lengths.max() == max_bits
    for (bit_offset, ids), checkpoint in zip(blocks, checkpoints):
        assert (
            code.decode(
                data, np.array([bit_offset + checkpoint]), np.array([len(ids)])
            ).tolist()
            == ids
        )
