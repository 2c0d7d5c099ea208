"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labeling functions vote on every document, and a label model estimates their reliability from the vote
counts. Its posteriors serve as soft labels for a linear scorer on hashed features, which generalises beyond the
heuristics and also covers documents on which they abstain. Documents are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm import ragged
from trendmood.llm.frames import sample_key, sample_by_key, with_struct_fields
from trendmood.llm.text_signals import TextProfile, character_classes
from trendmood.llm.weak_labels import (
    ABSTAIN,
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    apply_labeling_functions,
    sigmoid,
)
from trendmood.llm.words import iter_text_chunks
from trendmood.workspace import repartition_if_small

_MODEL_SCHEMA = "good_share double, on_good array<double>, on_junk array<double>, weights array<double>, bias double"
_CHUNK_BYTES = 2**20
_STEPS = 500
_BATCH_ROWS = 128
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9
_SHRINKAGE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and a linear scorer with one weight per hashed feature."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        label_params = (
            float(self.labels.good_share),
            self.labels.on_good.tolist(),
            self.labels.on_junk.tolist(),
        )
        spark.createDataFrame(
            [(*label_params, self.weights.tolist(), self.bias)], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        label_model = LabelModel(
            row.good_share, np.array(row.on_good), np.array(row.on_junk)
        )
        return cls(label_model, np.array(row.weights), row.bias)


def train_quality_model(
    docs: DataFrame,
    labeling_fns: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_training_rows: int = 8_000,
    feature_bits: int = 13,
) -> QualityModel:
    """Fit the label model on the votes for all texts, and the scorer on at most ``max_training_rows`` texts.

    The data collected to the driver is bounded: counts for at most 3 ** len(labeling_fns) vote patterns, and up to
    about 2 ** feature_bits values per training row. The model does not depend on row order. Texts with no words are
    ignored, and duplicate rows count separately. A model trained without any text keeps everything.
    Texts on which every labeling function abstains have no label and are excluded from scorer training.
    """
    texts = repartition_if_small(docs.select("doc_id", "text")).filter(
        F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )

    def compute_votes(profile: TextProfile) -> pa.Array:
        return ragged.matrix_to_binary_array(
            apply_labeling_functions(profile.signals(), labeling_fns)
        )

    vote_counts = (
        texts.groupBy(_apply_profile_udf(compute_votes, "binary").alias("votes"))
        .count()
        .toArrow()
        .sort_by("votes")
    )
    counts = vote_counts["count"].to_numpy()
    distinct_votes = ragged.from_binary_array(
        vote_counts["votes"].combine_chunks(), np.int8
    )[0].reshape(-1, len(labeling_fns))
    label_model = LabelModel.fit(distinct_votes, counts)

    def build_examples(profile: TextProfile) -> pa.Array:
        row_ids, feature_ids, values = profile.features(feature_bits)
        order = np.argsort(row_ids, kind="stable")
        bounds = ragged.lengths_to_bounds(np.bincount(row_ids))
        votes = apply_labeling_functions(profile.signals(), labeling_fns)
        columns = {
            "has_vote": (votes != ABSTAIN).any(axis=1),
            "label": label_model.posterior(votes),
            "slots": ragged.to_binary_array(feature_ids[order], bounds),
            "values": ragged.to_binary_array(values[order].astype(np.float16), bounds),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    key = sample_key("doc_id", "text")
    n_labelled = int(counts[(distinct_votes != ABSTAIN).any(axis=1)].sum())
    sample = sample_by_key(texts, key, n_labelled, max_training_rows).select(
        key.alias("key"), "text"
    )
    example_struct = _apply_profile_udf(
        build_examples, "has_vote boolean, label double, slots binary, values binary"
    )
    examples = (
        with_struct_fields(sample, example_struct)
        .filter("has_vote")
        .drop("text", "has_vote")
    )
    examples = examples.orderBy("key").limit(max_training_rows).toArrow()
    return QualityModel(
        label_model, *_fit_scorer(examples, feature_bits, label_model.good_share)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_quality: float = 0.5
) -> DataFrame:
    """Add ``quality`` (the probability that the full text is good) and ``kept`` (``quality >= min_quality``).

    Returns one row per input row, and identical texts get identical scores. Texts that are null or have no words
    score 0. There is no limit on text length.
    """
    weights, bias = model.weights, model.bias

    def predict(profile: TextProfile) -> pa.Array:
        row_ids, feature_ids, values = profile.features(len(weights).bit_length() - 1)
        scores = sigmoid(np.bincount(row_ids, weights[feature_ids] * values) + bias) * (
            profile.n_words > 0
        )
        return pa.StructArray.from_arrays(
            [scores, scores >= min_quality], ["quality", "kept"]
        )

    return with_struct_fields(
        repartition_if_small(docs),
        _apply_profile_udf(predict, "quality double, kept boolean"),
    )


def _apply_profile_udf(
    func: Callable[[TextProfile], pa.Array], result_type: str
) -> Column:
    char_classes = character_classes()

    @F.arrow_udf(result_type)
    def profile_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(TextProfile(chunk, char_classes))
                for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
            )

    return profile_udf("text")


def _fit_scorer(
    examples: pa.Table, feature_bits: int, positive_prior: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels using mini-batch gradient descent with momentum over shuffled examples."""
    weights = np.zeros(2**feature_bits)
    bias = float(np.log(positive_prior / (1 - positive_prior)))
    velocity = np.zeros_like(weights)
    batches = examples.combine_chunks().to_batches(_BATCH_ROWS) if len(examples) else []
    for step in range(_STEPS if batches else 0):
        batch = batches[step % len(batches)]
        feature_ids, bounds = ragged.from_binary_array(batch["slots"], np.int32)
        row_ids = ragged.parent_indices(bounds)
        values = ragged.from_binary_array(batch["values"], np.float16)[0].astype(
            np.float64
        )
        errors = (
            sigmoid(np.bincount(row_ids, weights[feature_ids] * values) + bias)
            - batch["label"].to_numpy()
        )
        gradient = (
            np.bincount(feature_ids, errors[row_ids] * values, len(weights))
            / len(batches[0])
            + _SHRINKAGE * weights
        )
        velocity = _MOMENTUM * velocity + gradient
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * velocity
    return weights, bias
