"""Tests for the classifier, using a corpus small enough to verify by hand."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.brute_force.model import NaiveBayes
from tests.helpers import assert_same_rows
from trendmood.functions.text import character_pairs
from trendmood.operators.evaluation import classification_report, confusion_cells
from trendmood.operators.naive_bayes import (
    predict_label,
    score_sentiment,
    train_naive_bayes,
)
from trendmood.operators.posts import mean_over_sentences
from trendmood.operators.preprocessing import Preprocessing
from trendmood.operators.selection import cross_validate
from trendmood.sources.models import load_model, save_model

# Maps each text to (full-text score, mean sentence score).
EXPECTED_SCORES = {
    "good": (40 / 47, 40 / 47),
    "GOOD good": (800 / 849, 800 / 849),
    "bad": (5 / 12, 5 / 12),
    "unseen": (2 / 3, 2 / 3),
    "": (2 / 3, 1 / 2),
    "good。bad！": (100 / 149, 715 / 1128),
    "good. bad!": (100 / 149, 100 / 149),
    "bad " * 5000: (0.0, 0.0),
    None: (None, None),
}


def train(spark, samples, preprocessing=Preprocessing()):
    return train_naive_bayes(
        spark.createDataFrame(samples, "label int, text string"), preprocessing
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, [(1, "good good"), (1, "Good, day"), (0, "bad day")])


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(
        list(enumerate(EXPECTED_SCORES)), "post_id bigint, text string"
    )


def test_scores_match_exact_fractions(model, posts):
    assert_same_rows(
        score_sentiment(posts, model),
        enumerate(text_score for text_score, _ in EXPECTED_SCORES.values()),
    )
    means_df = mean_over_sentences(posts, model).drop("n_sentences")
    assert_same_rows(
        means_df,
        enumerate(sentence_mean for _, sentence_mean in EXPECTED_SCORES.values()),
    )


def test_prediction_breaks_ties_by_lowest_label(spark, posts):
    balanced_model = train(spark, [(7, "x"), (-2, "y")])
    assert_same_rows(
        predict_label(posts.filter("text = 'good'"), balanced_model), [(0, 0.5, -2)]
    )


def test_save_model_creates_new_version_and_retains_previous(
    spark, model, posts, tmp_path
):
    new_model = train(spark, [(0, "good"), (1, "bad")])
    assert [
        save_model(classifier, str(tmp_path)) for classifier in (model, new_model)
    ] == [0, 1]
    assert_same_rows(
        load_model(spark, str(tmp_path)).parameters(), new_model.parameters()
    )
    assert_same_rows(
        score_sentiment(posts, load_model(spark, str(tmp_path), 0)),
        score_sentiment(posts, model),
    )


def test_load_model_restores_preprocessing(spark, odd_inputs):
    posts_df = odd_inputs.posts("post_id", "text")
    loaded_model = load_model(spark, odd_inputs.saved_model)
    assert_same_rows(
        loaded_model.preprocessing.term_counts(posts_df),
        odd_inputs.preprocessing.term_counts(posts_df),
    )


def test_load_model_restores_builtin_tokenizer_and_requires_custom_tokenizer(
    spark, tmp_path
):
    def tokenize_chars(text):
        return F.split(text, "")

    for tokenizer in (character_pairs, tokenize_chars):
        save_model(
            train(spark, [(0, "abc")], Preprocessing(tokenizer=tokenizer)),
            str(tmp_path),
        )
    assert (
        load_model(spark, str(tmp_path), 0).preprocessing.tokenizer is character_pairs
    )
    assert (
        load_model(spark, str(tmp_path), tokenizer=tokenize_chars).vocabulary_size == 3
    )
    with pytest.raises(ValueError, match="custom tokenizer"):
        load_model(spark, str(tmp_path))


def test_load_model_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def test_classifier_supports_high_cardinality_labels(spark, posts):
    samples = [
        (label, "day " * (label % 3) + ("good good" if label == 700 else "bad"))
        for label in range(1001)
    ]
    multiclass_model = train(spark, samples)
    reference_model = NaiveBayes(
        [(label, Counter(text.split()), 1) for label, text in samples]
    )
    assert multiclass_model.parameters().count() == 3 * 1001

    term_counts = [
        Counter(re.findall("[a-z]+", text.lower()))
        for text in EXPECTED_SCORES
        if text is not None
    ]
    expected = [
        (post_id, reference_model.score(counts), reference_model.predict(counts))
        for post_id, counts in enumerate(term_counts)
    ]
    assert_same_rows(
        predict_label(posts, multiclass_model),
        [*expected, (len(term_counts), None, None)],
    )
    confusion_df = confusion_cells(
        predict_label(
            spark.createDataFrame(samples, "label int, text string"), multiclass_model
        )
    )
    assert tuple(confusion_df.selectExpr("count(*)", "sum(n)").first()) == (
        1001**2,
        1001,
    )


def test_cross_validation_supports_high_cardinality_labels(spark):
    # Each class has a unique word and two samples, which are assigned to different folds.
    class_word_expr = (
        "concat('w', translate(string(id DIV 2), '0123456789', 'abcdefghij')) AS text"
    )
    samples_df = spark.range(2002).selectExpr(
        "id AS line_id", "int(id DIV 2) AS label", class_word_expr
    )
    assert_same_rows(
        cross_validate(samples_df, Preprocessing(), alphas=[0.1]),
        [(0.1, 2002, 2002, 1.0, True)],
    )


def test_classification_report_metrics(spark):
    predictions_df = spark.createDataFrame(
        zip([1, 1, 1, 1, 0, 0], [1, 1, 0, 0, 0, 1]), "label int, predicted_label int"
    )
    expected = [
        ("0", 1 / 3, 1 / 2, 2 / 5, 2, 1 / 2),
        ("1", 2 / 3, 1 / 2, 4 / 7, 4, 1 / 2),
        ("macro avg", 1 / 2, 1 / 2, 17 / 35, 6, 1 / 2),
        ("weighted avg", 5 / 9, 1 / 2, 18 / 35, 6, 1 / 2),
    ]
    assert_same_rows(classification_report(predictions_df), expected)
