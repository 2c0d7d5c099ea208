"""Model persistence.

A saved model is a directory with its tables as Parquet and its settings as JSON. It includes the lexicon and stop
words, so scoring always uses the same preprocessing as training. Each save creates a new current version without
affecting jobs that are reading an earlier one.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from trendmood.functions.text import character_pairs, split_tokens
from trendmood.operators.logistic import WEIGHTS_SCHEMA, LogisticModel
from trendmood.operators.naive_bayes import COUNTS_SCHEMA, ClassTotals, SentimentModel
from trendmood.operators.preprocessing import Preprocessing, Tokenizer
from trendmood.operators.segmenter import Segmenter
from trendmood.sources import folders
from trendmood.sources.folders import Versions
from trendmood.sources.tables import read_table

# Tokenizers that are saved by name and restored automatically. Any other must be passed again when loading.
TOKENIZERS = {"character-pairs": character_pairs, "as-written": split_tokens}


def save_model(
    model: SentimentModel, path: str, notes: Mapping[str, object] | None = None
) -> int:
    """Save ``model`` and any ``notes`` as a new version at ``path``, and return the version number."""
    settings = {
        "classes": model.classes,
        "vocabulary_size": model.vocabulary_size,
        "vocabulary_bytes": model.vocabulary_bytes,
        "alpha": model.alpha,
        "notes": dict(notes or {}),
    }
    return _save(model.counts, model.preprocessing, settings, path)


def load_model(
    spark: SparkSession,
    path: str,
    version: int | None = None,
    tokenizer: Tokenizer | None = None,
) -> SentimentModel:
    """Load the latest or a given version. A ``tokenizer`` that is not in ``TOKENIZERS`` must be passed again."""
    folder = Versions(spark, path).folder(version)
    settings = _read_settings(spark, folder)
    return SentimentModel(
        spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/terms"),
        _load_preprocessing(spark, folder, settings["preprocessing"], tokenizer),
        tuple(ClassTotals(*totals) for totals in settings["classes"]),
        settings["vocabulary_size"],
        settings["vocabulary_bytes"],
        settings["alpha"],
    )


def model_notes(spark: SparkSession, path: str) -> dict:
    """Return the notes saved with the latest model version."""
    return _read_settings(spark, Versions(spark, path).folder())["notes"]


def save_logistic_model(model: LogisticModel, path: str) -> int:
    settings = {"intercept": model.intercept, "positive_label": model.positive_label}
    return _save(model.weights, model.preprocessing, settings, path)


def load_logistic_model(
    spark: SparkSession, path: str, tokenizer: Tokenizer | None = None
) -> LogisticModel:
    folder = Versions(spark, path).folder()
    settings = _read_settings(spark, folder)
    return LogisticModel(
        spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{folder}/terms"),
        _load_preprocessing(spark, folder, settings["preprocessing"], tokenizer),
        settings["intercept"],
        settings["positive_label"],
    )


def _save(
    terms: DataFrame, preprocessing: Preprocessing, settings: dict, path: str
) -> int:
    spark = terms.sparkSession
    versions = Versions(spark, path)
    version = versions.latest() + 1
    config = {
        "clean": preprocessing.clean,
        "negators": preprocessing.negators,
        "has_lexicon": preprocessing.segmenter is not None,
        "has_stopwords": preprocessing.stopwords is not None,
        "has_tokenizer": preprocessing.tokenizer is not None,
        "tokenizer": next(
            (
                name
                for name, func in TOKENIZERS.items()
                if func is preprocessing.tokenizer
            ),
            None,
        ),
    }
    with versions.new(version) as folder:
        terms.write.parquet(f"{folder}/terms")
        if config["has_lexicon"]:
            preprocessing.segmenter.lexicon.write.parquet(f"{folder}/lexicon")
        if config["has_stopwords"]:
            preprocessing.stopwords.select("word").write.parquet(f"{folder}/stopwords")
        folders.write_text(
            spark,
            f"{folder}/settings.json",
            json.dumps({**settings, "preprocessing": config}),
        )
    return version


def _read_settings(spark: SparkSession, folder: str) -> dict:
    return json.loads(folders.read_text(spark, f"{folder}/settings.json"))


def _load_preprocessing(
    spark: SparkSession, folder: str, config: dict, tokenizer: Tokenizer | None
) -> Preprocessing:
    tokenizer = tokenizer or TOKENIZERS.get(config.get("tokenizer"))
    if config["has_tokenizer"] != (tokenizer is not None):
        trained = "with" if config["has_tokenizer"] else "without"
        raise ValueError(
            f"The model in {folder} was trained {trained} a custom tokenizer and must be loaded so."
        )
    segmenter = (
        Segmenter(read_table(spark, f"{folder}/lexicon", "lexicon"))
        if config["has_lexicon"]
        else None
    )
    stopwords = (
        spark.read.schema("word string").parquet(f"{folder}/stopwords")
        if config["has_stopwords"]
        else None
    )
    return Preprocessing(
        segmenter, stopwords, config["clean"], tuple(config["negators"]), tokenizer
    )
