"""Adapting a model to unlabeled texts by expectation-maximization.

See Nigam, McCallum, Thrun and Mitchell, "Text Classification from Labeled and Unlabeled Documents using EM", 2000.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.operators.naive_bayes import (
    SentimentModel,
    classify_terms,
    count_for_label,
    model_from_counts,
)
from trendmood.workspace import cached


def self_train(
    base: SentimentModel, documents: DataFrame, iterations: int = 5, weight: float = 0.1
) -> SentimentModel:
    """Refit ``base`` on its own counts plus the expected per-class counts of the unlabeled ``documents``.

    ``documents`` has non-null ``terms`` plus columns that form a unique key, and should be materialized. ``weight``
    is the weight of a document relative to a labeled line. The vocabulary and the classes do not change.
    """
    if not base.classes:
        return base
    key_cols = documents.drop("terms").columns
    class_indices = range(len(base.classes))
    labeled_counts = base.counts.select(
        "term",
        F.lit(True).alias("is_known"),
        *(
            count_for_label(label).alias(f"n_{c}")
            for c, label in enumerate(base.labels)
        ),
    )
    counts = F.expr(
        f"map({', '.join(f'int({label}), sum(n_{c})' for c, label in enumerate(base.labels))})"
    )

    model = base
    # Partition the documents by key so that each iteration only shuffles partial counts by term.
    with cached(
        documents.repartition(*key_cols).sortWithinPartitions(key_cols)
    ) as documents:
        documents.count()
        for _ in range(iterations):
            weighted_posteriors = classify_terms(documents, model).selectExpr(
                *key_cols,
                *(f"{weight!r}D * probabilities[{c}] AS n_{c}" for c in class_indices),
            )
            expected_counts = documents.join(
                weighted_posteriors.hint("merge"), key_cols
            ).selectExpr(
                "explode(array_append(terms, NULL)) AS term",
                "false AS is_known",
                *(f"n_{c}" for c in class_indices),
            )
            updated_counts = (
                labeled_counts.unionByName(expected_counts)
                .groupBy("term")
                .agg(F.max("is_known").alias("is_known"), counts.alias("counts"))
                .filter("is_known")
                .drop("is_known")
            )
            model = model_from_counts(updated_counts, base.preprocessing, base.alpha)
    return model
