"""Tests for the weak-supervision label model and the quality classifier."""

import random

import numpy as np

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    junk,
    generate_words,
    prose,
    table,
    add_conflicting_columns,
)
from trendmood.llm import queries
from trendmood.llm.quality import QualityModel, score_quality, train_quality_model
from trendmood.llm.weak_labels import LabelingFunction, LabelModel


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    tpr = np.array([0.99, 0.95, 0.9, 0.7, 0.6])
    tnr = np.array([0.6, 0.9, 0.5, 0.7, 0.55])
    is_good = rng.random(40_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(is_good[:, None], tpr, tnr)
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert np.allclose(
        [model.good_share, *model.on_good, *model.on_junk], [0.7, *tpr, *tnr], atol=0.03
    )
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.03
    )


def test_saved_model_scores_unseen_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(2)
    corpus = [
        (prose if i % 5 else junk)(rng, rng.randint(30, 300)) for i in range(900)
    ] + EDGE_CASE_TEXTS
    docs = add_conflicting_columns(
        table(spark, [(None, text) for text in corpus], TEXTS_SCHEMA),
        "key",
        "votes",
        "label",
    )
    model = train_quality_model(docs, max_training_rows=600)
    assert np.array_equal(
        model.weights,
        train_quality_model(docs.repartition(3), max_training_rows=600).weights,
    )
    model.save(spark, str(tmp_path / "model"))

    good = [prose(rng, n_words) for n_words in (*range(40, 140), 30_000)]
    bad = [junk(rng, n_words) for n_words in (*range(40, 140), 30_000)]
    unseen_docs = add_conflicting_columns(
        table(
            spark, [(1, text) for text in good + bad + EDGE_CASE_TEXTS], TEXTS_SCHEMA
        ),
        "quality",
        "Kept",
    )
    scored = score_quality(
        unseen_docs, QualityModel.load(spark, str(tmp_path / "model"))
    )
    assert scored.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "quality", "kept"]
    rows = scored.collect()
    accepted_texts = {row.text for row in rows if row.kept}
    assert len(rows) == len(good + bad + EDGE_CASE_TEXTS) and all(
        0 <= row.quality <= 1 for row in rows
    )
    assert accepted_texts >= set(good) and not accepted_texts & {
        *bad,
        *EDGE_CASE_TEXTS[:4],
    }
    assert len({row.quality for row in rows if row.text == "one"}) == 1


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    docs = table(
        spark, [(i, prose(rng, rng.randint(1, 200))) for i in range(200)], TEXTS_SCHEMA
    )
    assert score_quality(docs, train_quality_model(docs)).filter("kept").count() == 200


def test_rejects_short_low_quality_text_and_keeps_short_prose(spark):
    rng = random.Random(4)
    good = [prose(rng, rng.randint(1, 8) if i % 3 else 100) for i in range(300)]
    # Synthetic text, deliberately corrupted with symbol noise.
    bad = [
        " ".join(
            word + rng.choice("*$&") * 3
            for word in generate_words(rng, rng.randint(2, 6))
        )
        for _ in range(40)
    ]
    docs = table(spark, list(enumerate(good + bad)), TEXTS_SCHEMA)
    assert {
        row.text
        for row in score_quality(docs, train_quality_model(docs))
        .filter("kept")
        .collect()
    } == set(good)


def test_training_ignores_texts_where_all_labeling_functions_abstain(spark):
    rng = random.Random(5)
    labeling_functions = [LabelingFunction("capitals", good_from=0.15, junk_from=0.4)]
    labeled = [prose(rng, 60) for _ in range(20)]
    dfs = [
        table(spark, list(enumerate(texts)), TEXTS_SCHEMA)
        for texts in (labeled, labeled + generate_words(rng, 50))
    ]
    baseline_weights, weights_with_abstains = (
        train_quality_model(df, labeling_functions).weights for df in dfs
    )
    assert baseline_weights.any() and np.allclose(
        baseline_weights, weights_with_abstains, atol=1e-6
    )


def test_predictions_match_held_out_labels(spark, sample_dir):
    labels = queries.read(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    scored = queries.document_quality(spark, sample_dir).join(labels, "doc_id")
    recall = dict(
        scored.selectExpr("is_good", "int(kept = is_good) AS agrees")
        .groupBy("is_good")
        .avg()
        .collect()
    )
    assert recall[True] >= 0.99 and recall[False] >= 0.95
