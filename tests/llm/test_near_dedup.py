"""Tests for near-duplicate document detection against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa

from tests.helpers import assert_same_rows, settings
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_words,
    table,
    add_conflicting_columns,
)
from trendmood.llm import near_dedup
from trendmood.llm.shingles import (
    hash_shingles,
    compute_minhash_signatures,
    shingle_set,
)
from trendmood.settings import BROADCAST_BYTES


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), n_edits), generate_words(rng, n_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def test_duplicate_groups_match_brute_force_with_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    original, prefix, chain, borderline, long = (
        generate_words(rng, n_words) for n_words in (120, 80, 400, 104, 30_000)
    )
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(300)),
    ]
    texts += [prefix + generate_words(rng, rng.randint(8, 60)) for _ in range(200)]
    texts += [chain[start : start + 100] for start in range(0, 300, 12)]
    texts += [
        borderline,
        borderline[:79],
        borderline[26:],
        long,
        apply_random_edits(rng, long, 300),
        *[generate_words(rng, 30)] * 250,
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "two words",
        "Two\twords",
        "two words more",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (3, texts[3]), (4, "É")]

    pair_counts, confirm = [], near_dedup._confirm
    monkeypatch.setattr(
        near_dedup,
        "_confirm",
        lambda *args: pair_counts.append(args[-1].count()) or confirm(*args),
    )
    docs = add_conflicting_columns(
        table(spark, [*rows, (None, "one")], TEXTS_SCHEMA),
        "n_shingles",
        "component_id",
        "kept",
    )
    with settings(
        spark,
        {BROADCAST_BYTES: "600", "spark.sql.execution.arrow.maxRecordsPerBatch": "500"},
    ):
        assert_same_rows(
            near_dedup.near_duplicates(docs), brute_force.find_near_duplicates(rows)
        )
    assert sum(pair_counts) < 15 * len(rows)


def test_prefix_filter_finds_all_similar_pairs_across_groups(spark):
    rng = random.Random(2)
    base = generate_words(rng, 100)
    texts = [
        " ".join(
            apply_random_edits(rng, base[: rng.randint(70, 100)], rng.randint(0, 3))
        )
        for _ in range(80)
    ]
    groups = [0 if i < 40 else i // 3 for i in range(80)]
    shingles = [shingle_set(text.encode(), 5) for text in texts]
    similar_pairs = {
        (i, j)
        for i in range(80)
        for j in range(i)
        if groups[i] != groups[j]
        and 4 * len(shingles[i] & shingles[j]) >= 3 * len(shingles[i] | shingles[j])
    }
    docs = table(
        spark, list(zip(range(80), texts, groups)), f"{TEXTS_SCHEMA}, group bigint"
    )
    candidate_pairs = set(
        map(tuple, near_dedup._find_prefix_filter_candidates(docs, 75, 5).collect())
    )
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and all(groups[i] != groups[j] for i, j in candidate_pairs)
    )


def test_minhash_collisions_match_jaccard_similarity_and_are_independent():
    rng = random.Random(3)
    texts = [
        " ".join(words[:end])
        for words in (generate_words(rng, 104) for _ in range(200))
        for end in (104, 79)
    ]
    signatures = compute_minhash_signatures(hash_shingles(pa.array(texts), 5), 480)
    collisions = signatures[::2] == signatures[1::2]
    assert abs(collisions.mean() - 0.75) < 0.01
    assert abs(np.all(collisions.reshape(-1, 5), axis=1).mean() - 0.75**5) < 0.015
