"""Tests for source mixing: per-source targets, splitting-tree shard assignment and output documents."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import LOW_LIMIT_CONF, assert_same_rows, settings
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    add_conflicting_columns,
)
from trendmood.llm import splitting_tree
from trendmood.llm.mixing import plan_mix, repeating_weights, weights_by_name
from trendmood.llm.queries import plan_training_mix


def test_source_word_counts_match_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + [None, None, "", "B", "a", "￮", "😀"]
    rows = [
        (i, prose(rng, rng.randint(1, 60)), rng.choice(sources)) for i in range(400)
    ]
    rows += [(400 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (500, None, "empty"),
        (501, prose(rng, 20_000), "hot"),
        (None, "no id", "a"),
        rows[0],
        rows[0],
    ]
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    targets = brute_force.compute_source_targets(
        sizes, brute_force.assign_cyclic_weights(sizes), 1.5, 2
    )

    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "shard", "target", "n_words"
    )
    usage = plan_training_mix(docs).usage().collect()
    expected = [
        (doc_id, len(brute_force.words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in targets.items():
        assert (
            abs(
                sum(
                    row.taken for row in usage if source_by_doc_id[row.doc_id] == source
                )
                - target
            )
            <= 0.5
        )

    with settings(spark, LOW_LIMIT_CONF):
        mixed = plan_mix(
            docs.repartition(3),
            repeating_weights([3, 1, 2]),
            1.5,
            n_shards=5,
            block_words=50,
        ).documents()
        assert mixed.columns == [*docs.drop("shard").columns, "shard"]
        word_counts = Counter()
        for row in mixed.collect():
            word_counts[row.doc_id] += len(brute_force.words(row.text))
    for row in usage:
        word_counts[row.doc_id] -= row.taken
    assert not any(word_counts.values())


def test_whole_document_mix_follows_source_weights_in_every_shard(spark):
    rows = [(i, "five words in a row", "abc"[i % 3]) for i in range(3000)]
    mix = plan_mix(
        table(spark, rows, DOCUMENTS_SCHEMA),
        weights_by_name({"a": 3, "b": 1}),
        0.5,
        2,
        True,
        n_shards=3,
        block_words=10,
    )
    mixed = mix.documents().collect()
    assert Counter(row.source for row in mixed) == {"a": 1125, "b": 375} and {
        row.text for row in mixed
    } == {rows[0][1]}
    assert len({row.doc_id for row in mixed}) == 1375
    for shard in range(3):
        shard_sources = [row.source for row in mixed if row.shard == shard]
        assert (
            abs(len(shard_sources) - 500) <= 4
            and 0.6 < shard_sources[:100].count("a") / 100 < 0.9
        )


def test_splitting_tree_assigns_each_block_once_with_hypergeometric_variance(spark):
    quotas = {1: 90_000, 2: 30_000, 3: 0, 4: 1, splitting_tree.SOURCES_PER_TREE: 7}
    assignments = splitting_tree.assign_blocks_to_shards(
        table(spark, list(quotas.items()), "source_number long, quota long"), 300, 5
    )
    sources, blocks, shards = (
        column.to_numpy() for column in assignments.toArrow().columns
    )
    assert all(
        sorted(blocks[sources == source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert np.ptp(np.bincount(shards[sources <= 4], minlength=300)) <= 1
    assert np.bincount(shards[sources == 2]).var() == pytest.approx(
        400 * 0.25 * 0.75, rel=0.25
    )
    assert abs(np.corrcoef(blocks[sources == 1], shards[sources == 1])[0, 1]) < 0.02
