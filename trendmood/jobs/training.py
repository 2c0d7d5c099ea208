"""Train the classifier from labelled lines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trendmood.operators.calibration import CURVE_SCHEMA, fit_calibration
from trendmood.operators.corpus import (
    extract_labeled_texts,
    rejected_lines,
    parse_stop_words,
)
from trendmood.operators.evaluation import REPORT_SCHEMA, classification_report
from trendmood.operators.lexicon import recurring_runs
from trendmood.operators.naive_bayes import predict_label, train_naive_bayes
from trendmood.operators.preprocessing import Preprocessing
from trendmood.operators.segmenter import Segmenter
from trendmood.sources.folders import Versions, empty_dataframe
from trendmood.sources.models import load_model, save_model
from trendmood.sources.quarantine import write_quarantine
from trendmood.sources.tables import SCHEMAS, read_lexicon, read_lines
from trendmood.workspace import materialize, repartition_if_small


def read_preprocessing(
    spark: SparkSession, lexicon_path: str | None, stopwords_path: str | None
) -> Preprocessing:
    """Build the standard preprocessing from a lexicon and a stop word list. Either path may be ``None``."""
    return Preprocessing(
        Segmenter(read_lexicon(spark, lexicon_path)) if lexicon_path else None,
        parse_stop_words(read_lines(spark, stopwords_path)) if stopwords_path else None,
    )


def train_and_save(
    train_lines: DataFrame,
    test_lines: DataFrame | None,
    preprocessing: Preprocessing,
    model_path: str,
    alpha: float = 1.0,
) -> int:
    """Train on the valid lines, save the model regardless of its accuracy, and return its version.

    Invalid lines are quarantined under ``model_path``, once per version. The optional test set never affects the
    model; its evaluation report is stored alongside the model for :func:`read_report`.
    """
    rejects = rejected_lines(train_lines, "train_lines")
    if test_lines is not None:
        rejects = rejects.union(rejected_lines(test_lines, "test_lines"))
    write_quarantine(
        rejects, model_path, Versions(train_lines.sparkSession, model_path).latest() + 1
    )

    model = train_naive_bayes(
        extract_labeled_texts(repartition_if_small(train_lines)), preprocessing, alpha
    )
    version = save_model(model, model_path)
    if test_lines is not None:
        report = classification_report(
            predict_label(
                extract_labeled_texts(repartition_if_small(test_lines)), model
            )
        )
        _report_versions(train_lines.sparkSession, model_path).replace(report, version)
    return version


def retrain_with_new_words(
    posts: DataFrame,
    train_lines: DataFrame,
    preprocessing: Preprocessing,
    lexicon_path: str,
    model_path: str,
) -> DataFrame:
    """Save a lexicon extended with names and slang from the posts and lines, retrain, and return the new words."""
    preprocessing = replace(
        preprocessing,
        segmenter=preprocessing.segmenter or _empty_segmenter(posts.sparkSession),
    )
    texts = posts.select("text").union(
        extract_labeled_texts(train_lines).select("text")
    )
    new_words = materialize(recurring_runs(texts, preprocessing))
    lexicon_versions = Versions(posts.sparkSession, lexicon_path)
    lexicon_versions.replace(preprocessing.segmenter.lexicon.unionByName(new_words))
    updated_preprocessing = replace(
        preprocessing, segmenter=Segmenter(lexicon_versions.read(SCHEMAS["lexicon"]))
    )
    train_and_save(train_lines, None, updated_preprocessing, model_path)
    return new_words


def _empty_segmenter(spark: SparkSession) -> Segmenter:
    return Segmenter(empty_dataframe(spark, SCHEMAS["lexicon"]))


def calibrate_model(test_lines: DataFrame, model_path: str) -> None:
    """Fit a calibration curve on held-out lines and store it with the current model version."""
    model = load_model(test_lines.sparkSession, model_path)
    curve = fit_calibration(
        predict_label(extract_labeled_texts(repartition_if_small(test_lines)), model),
        model.positive_label,
    )
    _calibration_versions(test_lines.sparkSession, model_path).replace(curve)


def read_calibration(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the latest calibration curve for the current model."""
    return _calibration_versions(spark, model_path).read(CURVE_SCHEMA)


def _calibration_versions(spark: SparkSession, model_path: str) -> Versions:
    return Versions(spark, f"{Versions(spark, model_path).folder()}/calibration")


def read_report(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the latest test set evaluation report stored with the model."""
    return _report_versions(spark, model_path).read(REPORT_SCHEMA)


def _report_versions(spark: SparkSession, model_path: str) -> Versions:
    return Versions(spark, f"{model_path}/report")
