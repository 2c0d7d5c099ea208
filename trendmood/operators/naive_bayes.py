"""Multinomial Naive Bayes on DataFrames: training is one aggregation, and scoring is a join and a sum.

The vocabulary has no size limit and is never collected to the driver. Priors are unsmoothed class frequencies.
(MLlib's estimator holds the whole model in one process and smooths the priors.) The model follows McCallum and
Nigam, "A Comparison of Event Models for Naive Bayes Text Classification", 1998.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trendmood.functions.text import split_tokens
from trendmood.operators.lookup import Lookup
from trendmood.operators.preprocessing import Preprocessing
from trendmood.operators.segmenter import Segmenter
from trendmood.operators.skew import ENTRY_BYTES, FIELD_BYTES
from trendmood.workspace import materialize

# One row per term with its counts by label. The row with a null term holds the document counts.
COUNTS_SCHEMA = "term string, counts map<int, double>"

# Maximum number of classes scored in the faster wide format (a column per class). Above this, long format is used.
COLUMN_CLASSES = 16

# Log probabilities within this tolerance are tied, and the lowest label is predicted.
TIE_TOLERANCE = 1e-9


class ClassTotals(NamedTuple):
    label: int
    n_docs: float
    n_terms: float


@dataclass(frozen=True)
class SentimentModel:
    """Term counts in ``COUNTS_SCHEMA``, their per-class totals, and the preprocessing that produced them.

    ``classes`` is sorted by label in ascending order. The first class is negative and the second is positive.
    ``alpha`` is the additive smoothing parameter, added to every term's count in every class.
    """

    counts: DataFrame
    preprocessing: Preprocessing
    classes: tuple[ClassTotals, ...]
    vocabulary_size: int
    vocabulary_bytes: int
    alpha: float = 1.0

    @property
    def labels(self) -> list[int]:
        return [totals.label for totals in self.classes]

    @property
    def positive_label(self) -> int | None:
        return self.classes[1].label if len(self.classes) > 1 else None

    def class_array(self) -> Column:
        """Return ``classes`` as a constant array of structs."""
        classes_json = json.dumps([totals._asdict() for totals in self.classes])
        return F.from_json(
            F.lit(classes_json),
            "array<struct<label: int, n_docs: double, n_terms: double>>",
        )

    def likelihood(self, totals: ClassTotals) -> Column:
        """Return the smoothed probability of a term given a class, as an expression over the counts table."""
        return (count_for_label(totals.label) + self.alpha) / (
            totals.n_terms + self.alpha * self.vocabulary_size
        )

    def log_ratio(self, index: int = 1) -> Column:
        """Return a term's log-likelihood ratio for class ``index`` versus the first class, or null if out of range."""
        if index >= len(self.classes):
            return F.lit(None).cast("double")
        return F.ln(
            self.likelihood(self.classes[index]) / self.likelihood(self.classes[0])
        )

    def vocabulary(self) -> DataFrame:
        return self.counts.filter("term IS NOT NULL")

    def lookup(self, **columns: Column) -> Lookup:
        """Build a vocabulary lookup table with numeric ``columns`` and each term's training ``frequency``."""
        table = (
            self.vocabulary()
            .withColumns({"frequency": total_count(), **columns})
            .drop("counts")
        )
        n_bytes = self.vocabulary_bytes + self.vocabulary_size * (
            ENTRY_BYTES + FIELD_BYTES * len(table.columns)
        )
        return Lookup(
            table,
            ["term"],
            "frequency",
            n_bytes,
            sum(totals.n_terms for totals in self.classes),
        )

    @cached_property
    def log_ratios(self) -> Lookup:
        """Vocabulary lookup table with a ``ratio_<index>`` column for every class except the first."""
        return self.lookup(
            **{
                f"ratio_{index}": self.log_ratio(index)
                for index in range(1, len(self.classes))
            }
        )

    @cached_property
    def gains(self) -> Lookup:
        """Vocabulary lookup table with ``gains``: a term's log-likelihood ratio versus an unseen term, by label."""
        gains = F.transform_values("counts", lambda _, n: F.log1p(n / self.alpha))
        table = self.vocabulary().select(
            "term", total_count().alias("frequency"), gains.alias("gains")
        )
        return Lookup.measure(table, ["term"], "frequency")

    def parameters(self) -> DataFrame:
        """Return ``term, label, n, likelihood, prior`` for every term and class, including zero counts."""
        n = F.expr("nvl(counts[label], 0D)")
        by_class = self.vocabulary().select("*", F.inline(self.class_array()))
        return by_class.select(
            "term",
            "label",
            n.cast("bigint").alias("n"),
            (
                (n + self.alpha)
                / (F.col("n_terms") + self.alpha * self.vocabulary_size)
            ).alias("likelihood"),
            (F.col("n_docs") / sum(totals.n_docs for totals in self.classes)).alias(
                "prior"
            ),
        )


def count_for_label(label: int) -> Column:
    """Return a row's count for ``label``, as an expression over a counts table."""
    return F.expr(f"coalesce(counts[int({label})], 0D)")


def total_count() -> Column:
    """Return a row's total count across labels, as an expression over a counts table."""
    return F.expr("aggregate(map_values(counts), 0D, (total, n) -> total + n)")


def collect_classes(per_label: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per ``label``, sorted by label in ascending order."""
    return sorted(per_label.collect(), key=lambda row: row.label)


def count_terms(labeled_terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``label, terms`` documents into ``term, label, n``. Rows with a null term hold the document counts."""
    occurrences = labeled_terms.select(
        *by, "label", F.expr("explode(array_append(terms, NULL)) AS term")
    )
    return occurrences.groupBy(*by, "term", "label").agg(
        F.count("*").cast("double").alias("n")
    )


def pivot_label_counts(long_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert long-format ``term, label, n`` rows to ``COUNTS_SCHEMA``."""
    counts = F.map_from_entries(F.collect_list(F.struct("label", "n")))
    return long_counts.groupBy(*by, "term").agg(counts.alias("counts"))


def class_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_docs``, ``n_terms`` and the contribution to vocabulary size and bytes for each ``label``."""
    return (
        counts.selectExpr(*by, "term", "posexplode(counts) AS (position, label, n)")
        .groupBy(*by, "label")
        .agg(
            F.expr("sum(if(term IS NULL, n, 0)) AS n_docs"),
            F.expr("sum(if(term IS NULL, 0, n)) AS n_terms"),
            # Attribute each vocabulary term to the first label in its map to avoid double counting.
            F.expr("count(term) FILTER (WHERE position = 0) AS n_new"),
            F.expr("sum(if(position = 0, nvl(octet_length(term), 0), 0)) AS n_bytes"),
        )
    )


def model_from_counts(
    counts: DataFrame, preprocessing: Preprocessing, alpha: float = 1.0
) -> SentimentModel:
    """Build a model by materializing a counts table and computing its per-class totals."""
    counts = materialize(counts)
    per_label = collect_classes(class_totals(counts))
    return SentimentModel(
        counts,
        preprocessing,
        classes=tuple(
            ClassTotals(row.label, row.n_docs, row.n_terms) for row in per_label
        ),
        vocabulary_size=sum(row.n_new for row in per_label),
        vocabulary_bytes=sum(row.n_bytes for row in per_label),
        alpha=alpha,
    )


def _training_counts(labeled: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    return preprocessing.remove_stopwords(count_terms(preprocessing.terms(labeled)))


def train_naive_bayes(
    labeled: DataFrame, preprocessing: Preprocessing, alpha: float = 1.0
) -> SentimentModel:
    """Fit a model to ``label, text`` rows. Every row is a document, including duplicates and rows without terms."""
    if not alpha > 0:
        raise ValueError("The smoothing strength must be positive.")
    return model_from_counts(
        pivot_label_counts(_training_counts(labeled, preprocessing)),
        preprocessing,
        alpha,
    )


def pretrained_model(
    word_counts: DataFrame, segmenter: Segmenter | None
) -> SentimentModel:
    """Build a model from pretrained ``n_negative`` and ``n_positive`` counts for each ``word``.

    The two classes have equal priors, and terms are raw tokens with no normalization. Null and negative counts are
    treated as 0, and counts for duplicate words are summed.
    """
    counts = "map(0, sum(greatest(double(n_negative), 0)), 1, sum(greatest(double(n_positive), 0))) AS counts"
    by_term = (
        word_counts.filter("word IS NOT NULL")
        .groupBy(F.col("word").alias("term"))
        .agg(F.expr(counts))
    )
    doc_counts = word_counts.sparkSession.sql("SELECT string(NULL), map(0, 1D, 1, 1D)")
    return model_from_counts(
        by_term.union(doc_counts),
        Preprocessing(segmenter, clean=False, tokenizer=split_tokens),
    )


def update_naive_bayes(model: SentimentModel, labeled: DataFrame) -> SentimentModel:
    """Return a model incrementally updated with ``labeled``, equivalent to retraining on the combined data."""
    existing_counts = model.counts.selectExpr("term", "explode(counts) AS (label, n)")
    combined_counts = existing_counts.unionByName(
        _training_counts(labeled, model.preprocessing)
    )
    # A term has at most two rows per label here, so one shuffle by term serves both aggregations.
    summed_counts = (
        combined_counts.repartition("term")
        .groupBy("term", "label")
        .agg(F.sum("n").alias("n"))
    )
    return model_from_counts(
        pivot_label_counts(summed_counts), model.preprocessing, model.alpha
    )


def label_array(labels: Sequence[int]) -> Column:
    return F.expr(f"CAST(array({', '.join(map(str, labels))}) AS array<int>)")


def most_probable_label(labels: Column, log_weights: Column) -> Column:
    """Return the label with the highest non-null log weight. Ties go to the first of the ascending ``labels``."""
    is_max = _transform_minus_max(
        log_weights, lambda difference: difference >= -TIE_TOLERANCE
    )
    return F.get(labels, F.array_position(is_max, True).cast("int") - 1)


def _transform_minus_max(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each value minus the maximum. The single-element array avoids recomputing the maximum."""
    wrapped_max = F.array(F.array_max(values))
    return F.transform(
        wrapped_max,
        lambda max_value: F.transform(values, lambda value: func(value - max_value)),
    )[0]


def look_up_terms(
    documents: DataFrame, lookup: Lookup, preprocessing: Preprocessing
) -> DataFrame:
    """Explode ``terms`` into ``term, tf`` rows and left join the lookup table, preserving every document.

    If the join needs a shuffle, terms are first pre-aggregated per document and stop words are removed.
    """

    def explode_terms(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("term", F.explode_outer("terms"))
            .drop("terms")
            .withColumn("tf", F.lit(1))
        )

    return lookup.attach(
        documents,
        "left",
        explode_terms if lookup.fits() else preprocessing.count_within_rows,
    )


def _log_odds_wide(
    documents: DataFrame, key: list[str], model: SentimentModel
) -> DataFrame:
    """Compute log odds against the first class, using one column per class.

    Log odds stay small for long texts, where log probabilities would lose precision.
    """
    log_odds = ", ".join(
        (
            f"{math.log(totals.n_docs / model.classes[0].n_docs)!r}D + nvl(sum(tf * ratio_{index}), 0)"
            if index
            else "0D"
        )
        for index, totals in enumerate(model.classes)
    )
    by_document = look_up_terms(
        documents, model.log_ratios, model.preprocessing
    ).groupBy(key)
    return by_document.agg(
        F.expr(
            f"if(max(has_text), CAST(array({log_odds}) AS array<double>), NULL) AS log_odds"
        )
    )


def _log_odds_long(
    documents: DataFrame, key: list[str], model: SentimentModel
) -> DataFrame:
    """Compute unnormalized class log probabilities using a sparse long format.

    Every known term is scored as unseen in every class, with a correction row only for the classes it occurs in.
    """

    def score_class(_: Column, totals: Column, gain: Column) -> Column:
        unseen_penalty = F.col("n_known") * F.ln(
            totals["n_terms"] / model.alpha + max(model.vocabulary_size, 1)
        )
        return F.ln(totals["n_docs"]) + F.coalesce(gain, F.lit(0.0)) - unseen_penalty

    classes = F.map_from_arrays(label_array(model.labels), model.class_array())
    return (
        look_up_terms(documents, model.gains, model.preprocessing)
        .selectExpr(
            *key,
            "has_text",
            "tf",
            "posexplode_outer(gains) AS (_position, _class, _gain)",
        )
        .groupBy(*key, "has_text", "_class")
        .agg(
            F.expr("sum(tf * _gain) AS _gain"),
            F.expr("sum(if(_position = 0, tf, 0)) AS n_known"),
        )
        .groupBy(*key, "has_text")
        .agg(
            F.expr(
                "map_from_entries(collect_list(if(_class IS NULL, NULL, (_class, _gain)))) AS gains"
            ),
            F.sum("n_known").alias("n_known"),
        )
        .withColumn(
            "log_odds",
            F.when(
                F.col("has_text"),
                F.map_values(F.map_zip_with(classes, "gains", score_class)),
            ),
        )
    )


def classify_terms(documents: DataFrame, model: SentimentModel) -> DataFrame:
    """Replace ``terms`` with ``probabilities`` (one per class), ``score`` and ``predicted_label``.

    The other columns must form a unique key. Out-of-vocabulary terms are ignored, so a document with no known terms
    gets the priors. Null ``terms`` produces nulls. Partial aggregation shuffles only one narrow row per document.
    """
    key = documents.drop("terms").columns
    compute_log_odds = (
        _log_odds_wide if len(model.classes) <= COLUMN_CLASSES else _log_odds_long
    )
    probabilities = """aggregate(weights, 0D, (total, weight) -> total + weight,
                                 total -> transform(weights, weight -> weight / total))"""
    return (
        compute_log_odds(
            documents.withColumn("has_text", F.isnotnull("terms")), key, model
        )
        .withColumn("weights", _transform_minus_max(F.col("log_odds"), F.exp))
        .withColumn("probabilities", F.expr(probabilities))
        .select(
            *key,
            "probabilities",
            F.get("probabilities", 1).alias("score"),
            most_probable_label(label_array(model.labels), F.col("log_odds")).alias(
                "predicted_label"
            ),
        )
    )


def predict_label(texts: DataFrame, model: SentimentModel) -> DataFrame:
    """Replace ``text`` with ``score`` and ``predicted_label``. The other columns must form a unique key."""
    return classify_terms(model.preprocessing.terms(texts), model).drop("probabilities")


def score_sentiment(texts: DataFrame, model: SentimentModel) -> DataFrame:
    """Replace ``text`` with ``score``, the positive class probability. The other columns must form a unique key.

    The score is null if the text is null or the model has fewer than two classes.
    """
    return predict_label(texts, model).drop("predicted_label")


def probabilities_by_class(texts: DataFrame, model: SentimentModel) -> DataFrame:
    """Return one row per non-null text and class, with ``label, probability, is_predicted`` in place of ``text``."""
    key = texts.drop("text").columns
    classified = classify_terms(
        model.preprocessing.terms(texts.filter("text IS NOT NULL")), model
    )
    label = F.get(label_array(model.labels), "index")
    return classified.select(
        "*", F.posexplode("probabilities").alias("index", "probability")
    ).select(
        *key,
        label.alias("label"),
        "probability",
        (label == F.col("predicted_label")).alias("is_predicted"),
    )
