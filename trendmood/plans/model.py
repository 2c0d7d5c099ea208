"""Queries that train the classifier, evaluate it on the test set and compare alternative models."""

from pyspark.sql import DataFrame, SparkSession

from trendmood.functions.text import character_pairs
from trendmood.jobs.training import train_and_save
from trendmood.operators import evaluation, selection
from trendmood.operators.corpus import rejected_lines
from trendmood.operators.explanations import top_weighted_terms
from trendmood.operators.logistic import score_logistic, train_logistic
from trendmood.operators.naive_bayes import predict_label, train_naive_bayes
from trendmood.operators.preprocessing import Preprocessing
from trendmood.plans.inputs import QueryInputs
from trendmood.sources.models import (
    load_logistic_model,
    load_model,
    save_logistic_model,
)
from trendmood.sources.quarantine import write_quarantine

_PREDICTION_COLUMNS = ["line_id", "label", "predicted_label", "score"]


def _predictions(inputs: QueryInputs) -> DataFrame:
    return predict_label(inputs.labeled("test_lines"), inputs.model)


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the classifier, and return the saved model's parameters per term and class."""
    inputs = QueryInputs(spark, data_dir)
    train_and_save(
        inputs.table("train_lines"),
        inputs.table("test_lines"),
        inputs.preprocessing,
        inputs.output,
    )
    return load_model(spark, inputs.output).parameters()


def predict_test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true label, predicted label and score of every valid test line."""
    return _predictions(QueryInputs(spark, data_dir)).select(_PREDICTION_COLUMNS)


def evaluate_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1, their averages, and accuracy on the test set."""
    inputs = QueryInputs(spark, data_dir)
    write_quarantine(
        rejected_lines(inputs.table("test_lines"), "test_lines"), inputs.output
    )
    return evaluation.classification_report(_predictions(inputs))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test lines by true and predicted class."""
    return evaluation.confusion_cells(_predictions(QueryInputs(spark, data_dir)))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at score thresholds in steps of 0.01, to help choose a decision threshold."""
    inputs = QueryInputs(spark, data_dir)
    return evaluation.precision_by_threshold(
        _predictions(inputs), inputs.model.positive_label
    )


def held_out_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC and Brier score on the test set."""
    inputs = QueryInputs(spark, data_dir)
    return evaluation.ranking_quality(_predictions(inputs), inputs.model.positive_label)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean score with the observed positive rate in ten score bins. Topic means assume calibrated scores."""
    inputs = QueryInputs(spark, data_dir)
    return evaluation.calibration_bins(
        _predictions(inputs), inputs.model.positive_label
    )


def most_telling_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's 50 most positive and 50 most negative terms by weight."""
    return top_weighted_terms(QueryInputs(spark, data_dir).model)


def cross_validate_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation accuracy for five smoothing values and flag the best one."""
    inputs = QueryInputs(spark, data_dir)
    return selection.cross_validate(inputs.labeled("train_lines"), inputs.preprocessing)


def compare_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test accuracy for all eight on/off combinations of cleaning, negation merging and stop word removal."""
    inputs = QueryInputs(spark, data_dir)
    train_df = inputs.labeled("train_lines")
    test_df = inputs.labeled("test_lines")
    return selection.ablate_preprocessing(train_df, test_df, inputs.preprocessing)


def custom_tokenizer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test labels with a character bigram model, which needs no lexicon or stop word list."""
    inputs = QueryInputs(spark, data_dir)
    model = train_naive_bayes(
        inputs.labeled("train_lines"), Preprocessing(tokenizer=character_pairs)
    )
    return predict_label(inputs.labeled("test_lines"), model).select(
        _PREDICTION_COLUMNS
    )


def logistic_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression on the classifier's terms, and score the test set with it."""
    inputs = QueryInputs(spark, data_dir)
    save_logistic_model(
        train_logistic(inputs.labeled("train_lines"), inputs.preprocessing),
        inputs.output,
    )
    model = load_logistic_model(spark, inputs.output)
    is_positive = evaluation.is_positive(model.positive_label).alias("is_positive")
    return score_logistic(
        inputs.labeled("test_lines").select("line_id", is_positive, "text"), model
    )
