"""Naive Bayes model selection. All variants are trained in one pass and evaluated in another."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.scores import safe_divide
from trendmood.operators.lookup import Lookup
from trendmood.operators.naive_bayes import (
    class_totals,
    count_terms,
    pivot_label_counts,
    most_probable_label,
    total_count,
)
from trendmood.operators.preprocessing import Preprocessing
from trendmood.workspace import materialize

SMOOTHING_STRENGTHS = (0.1, 0.5, 1.0, 2.0, 5.0)

# The bit flag of each preprocessing step in a variant id.
_STEP_BITS = {"with_cleaning": 4, "with_negation": 2, "with_stopwords": 1}


def cross_validate(
    labeled: DataFrame,
    preprocessing: Preprocessing,
    alphas: Sequence[float] = SMOOTHING_STRENGTHS,
    n_folds: int = 5,
) -> DataFrame:
    """Return the cross-validated accuracy of each smoothing strength on rows of ``line_id, label, text``.

    A line's fold is its id modulo ``n_folds``. It is predicted with a model and vocabulary fitted on the other folds.
    ``is_best`` marks the alpha with the most correct predictions. Ties go to the smallest alpha.
    """
    fold = F.pmod("line_id", F.lit(n_folds)).cast("int")
    documents = materialize(preprocessing.terms(labeled.withColumn("variant", fold)))
    by_fold = preprocessing.remove_stopwords(count_terms(documents, by=["variant"]))
    other_folds = F.expr(f"explode(array_remove(sequence(0, {n_folds - 1}), variant))")
    counts = (
        by_fold.withColumn("variant", other_folds)
        .groupBy("variant", "term", "label")
        .agg(F.sum("n").alias("n"))
    )
    fold_metrics = _evaluate_variants(counts, documents, n_folds, alphas)

    results = materialize(
        fold_metrics.groupBy("alpha").agg(
            F.sum("n_lines").alias("n_lines"), F.sum("n_correct").alias("n_correct")
        )
    )
    best_alpha = results.orderBy(F.desc("n_correct"), "alpha").first().alpha
    return results.withColumns(
        {
            "accuracy": safe_divide("n_correct", "n_lines"),
            "is_best": F.col("alpha") == best_alpha,
        }
    )


def ablate_preprocessing(
    training: DataFrame, held_out: DataFrame, preprocessing: Preprocessing
) -> DataFrame:
    """Return vocabulary size and held-out accuracy with cleaning, negation and stopword removal each on or off."""
    stopword_bit = _STEP_BITS["with_stopwords"]
    counts = materialize(
        count_terms(_text_variants(training, preprocessing), by=["variant"])
    )
    # Stopword removal only shrinks the vocabulary, so its variants do not need to be tokenized again.
    filtered_counts = preprocessing.remove_stopwords(counts).withColumn(
        "variant", F.col("variant") + stopword_bit
    )
    documents = _text_variants(held_out, preprocessing).withColumn(
        "variant", F.expr(f"explode(array(variant, variant + {stopword_bit}))")
    )
    return _evaluate_variants(
        counts.unionByName(filtered_counts), documents, 2 ** len(_STEP_BITS), [1.0]
    ).select(
        *(
            F.expr(f"(variant & {bit}) > 0").alias(step)
            for step, bit in _STEP_BITS.items()
        ),
        "vocabulary_size",
        "n_correct",
        safe_divide("n_correct", "n_lines").alias("accuracy"),
    )


def _text_variants(labeled: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Return each line's ``terms`` with and without cleaning and negation handling, segmenting it only twice."""
    spaced = F.col("spaced")
    plain_terms = replace(preprocessing, negators=()).terms_of(spaced)
    negation_terms = preprocessing.terms_of(spaced)

    def build_negation_variants(clean: bool) -> DataFrame:
        variant = F.lit(clean * _STEP_BITS["with_cleaning"])
        variant_rows = F.stack(
            F.lit(2),
            variant,
            plain_terms,
            variant + _STEP_BITS["with_negation"],
            negation_terms,
        )
        segmented = replace(preprocessing, clean=clean).spaced(labeled)
        return segmented.select(
            "line_id", "label", variant_rows.alias("variant", "terms")
        )

    return build_negation_variants(False).union(build_negation_variants(True))


def _evaluate_variants(
    counts: DataFrame, documents: DataFrame, n_variants: int, alphas: Sequence[float]
) -> DataFrame:
    """Return ``vocabulary_size, n_lines, n_correct`` per ``variant`` and ``alpha``, including those with no lines.

    ``counts`` holds the training counts as ``variant, term, label, n``, and ``documents`` the lines to predict as
    ``variant, line_id, label, terms``.
    """
    models = materialize(pivot_label_counts(counts, by=["variant"]))
    by_variant = class_totals(models, by=["variant"]).groupBy("variant")
    classes = F.expr(
        "map_from_entries(sort_array(collect_list((label, (n_docs, n_terms))))) AS classes"
    )
    totals = materialize(
        by_variant.agg(F.sum("n_new").alias("vocabulary_size"), classes)
    )
    param_grid = (
        counts.sparkSession.range(n_variants, numPartitions=1)
        .select(
            F.expr("int(id) AS variant"),
            F.explode(F.lit([float(alpha) for alpha in alphas])).alias("alpha"),
        )
        .join(totals.select("variant", "vocabulary_size"), "variant", "left")
    )
    return (
        _predict_under_variants(documents, models, totals, alphas)
        .unionByName(param_grid, allowMissingColumns=True)
        .groupBy("variant", "alpha")
        .agg(
            F.expr("nvl(max(vocabulary_size), 0) AS vocabulary_size"),
            F.count("label").alias("n_lines"),
            F.expr("count_if(label = predicted_label) AS n_correct"),
        )
    )


def _predict_under_variants(
    documents: DataFrame, models: DataFrame, totals: DataFrame, alphas: Sequence[float]
) -> DataFrame:
    """Return ``variant, alpha, label, predicted_label`` per line and smoothing strength, for any number of classes.

    The computation is sparse: each in-vocabulary term is first scored as unseen in every class, and gets a row only
    for the classes it occurred in. That row's gain is the term's log-likelihood ratio against an unseen term.
    """
    line_key = "variant", "line_id", "label"
    gains = F.array(*(F.sum(F.log1p(F.col("n") / alpha)) for alpha in alphas))

    def explode_terms(df: DataFrame) -> DataFrame:
        return df.select(*line_key, F.explode_outer("terms").alias("term"))

    def log_weight(_: Column, stats: Column, gains: Column) -> Column:
        normalizer = stats["n_terms"] / F.col("alpha") + F.greatest(
            "vocabulary_size", F.lit(1)
        )
        return (
            F.ln(stats["n_docs"])
            + F.coalesce(gains[F.col("place")], F.lit(0.0))
            - F.col("n_known") * F.ln(normalizer)
        )

    return (
        Lookup.measure(
            models.withColumn("frequency", total_count()),
            ["variant", "term"],
            "frequency",
        )
        .attach(documents, "left", explode_terms)
        .selectExpr(*line_key, "posexplode_outer(counts) AS (position, class, n)")
        .groupBy(*line_key, "class")
        .agg(gains.alias("gains"), F.expr("count_if(position = 0) AS n_known"))
        .groupBy(*line_key)
        .agg(
            F.expr(
                "map_from_entries(collect_list(if(class IS NULL, NULL, (class, gains)))) AS gains"
            ),
            F.sum("n_known").alias("n_known"),
        )
        # Safe to broadcast: the totals have one row per variant.
        .join(F.broadcast(totals), "variant", "left")
        .select(
            "*",
            F.posexplode(F.lit([float(alpha) for alpha in alphas])).alias(
                "place", "alpha"
            ),
        )
        .withColumn(
            "log_weights", F.map_values(F.map_zip_with("classes", "gains", log_weight))
        )
        .withColumn(
            "predicted_label",
            most_probable_label(F.map_keys("classes"), F.col("log_weights")),
        )
        .select("variant", "alpha", "label", "predicted_label")
    )
