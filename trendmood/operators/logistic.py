"""Logistic regression on raw term counts, a challenger model with less extreme scores than Naive Bayes."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.operators.evaluation import is_positive
from trendmood.operators.lookup import Lookup
from trendmood.operators.naive_bayes import look_up_terms
from trendmood.operators.preprocessing import Preprocessing
from trendmood.workspace import materialize

WEIGHTS_SCHEMA = "term string, frequency bigint, weight double"

# Training stops once the weight vector is provably within this distance of the optimum.
_WEIGHT_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and one weight per vocabulary term (see ``WEIGHTS_SCHEMA``)."""

    weights: DataFrame
    preprocessing: Preprocessing
    intercept: float
    positive_label: int | None


def train_logistic(
    labeled: DataFrame, preprocessing: Preprocessing, l2_penalty: float = 0.005
) -> LogisticModel:
    """Train on rows of ``label, text``, minimizing mean log loss plus ``l2_penalty`` times the squared term weights.

    The second label in ascending order is the positive class. MLlib broadcasts the weights in every iteration, so
    only the most common terms that fit the broadcast limit (normally all terms) get their own features. The remaining
    weights stay in a DataFrame as a linear combination of a few orthonormal basis vectors, each of which adds one
    feature. Their gradient becomes the next basis vector until it converges to zero, so the broadcast limit affects
    the optimization path but not the optimum.
    """
    spark = labeled.sparkSession
    documents = preprocessing.terms(labeled.select("label", "text"))
    documents = materialize(
        documents.withColumn("row_id", F.monotonically_increasing_id())
    )
    labels = [
        row.label
        for row in documents.select("label").distinct().orderBy("label").take(2)
    ]
    positive_label = labels[1] if len(labels) > 1 else None
    documents = documents.withColumn(
        "label", is_positive(positive_label).cast("double")
    )

    occurrences = preprocessing.remove_stopwords(
        documents.select(F.explode("terms").alias("term"))
    )
    vocabulary = materialize(
        occurrences.groupBy("term").agg(F.count("*").alias("frequency"))
    )
    if positive_label is None:
        return LogisticModel(
            vocabulary.withColumn("weight", F.lit(0.0)),
            preprocessing,
            float("-inf"),
            None,
        )

    vocab_lookup = Lookup.measure(vocabulary, ["term"], "frequency")
    is_common = F.lit(True) if vocab_lookup.fits() else vocab_lookup.is_common()

    # MLlib needs at least one feature, so add a space as a placeholder. It is never a real term.
    common_terms = (
        vocabulary.filter(is_common)
        .selectExpr("array(term) AS terms")
        .union(spark.sql("SELECT array(' ')"))
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="counts", vocabSize=2**31 - 1
    ).fit(common_terms)
    terms = vectorizer.vocabulary
    n_documents = documents.count()
    features = vectorizer.transform(documents).selectExpr("*", "counts AS features")
    model = _fit(features, len(terms), n_documents, l2_penalty)

    rare_terms = vocabulary.filter(~is_common)
    basis_cols = []
    while not vocab_lookup.fits():
        gradient, norm = _orthogonal_gradient(
            rare_terms, basis_cols, model.transform(features), n_documents
        )
        if norm <= 2 * l2_penalty * _WEIGHT_TOLERANCE:
            break
        basis_cols.append(name := f"along_{len(basis_cols)}")
        rare_terms = gradient.withColumn(name, F.col("gradient") / norm).drop(
            "gradient"
        )
        basis_vector = Lookup.measure(
            rare_terms.select("term", "frequency", name), ["term"], "frequency"
        )
        by_document = look_up_terms(
            documents.select("row_id", "terms"), basis_vector, preprocessing
        ).groupBy("row_id")
        documents = materialize(
            documents.join(
                by_document.agg(F.expr(f"nvl(sum(tf * {name}), 0) {name}")), "row_id"
            )
        )
        assembler = VectorAssembler(
            inputCols=["counts", *basis_cols], outputCol="features"
        )
        features = assembler.transform(vectorizer.transform(documents))
        model = _fit(features, len(terms) + len(basis_cols), n_documents, l2_penalty)

    coefficients = model.coefficients.toArray()
    common_weights = spark.createDataFrame(
        pa.table({"term": terms, "weight": coefficients[: len(terms)]})
    )
    rare_weights = rare_terms.select(
        "term",
        "frequency",
        _linear_combination(basis_cols, coefficients[len(terms) :]).alias("weight"),
    )
    weights = vocabulary.join(common_weights, "term").unionByName(rare_weights)
    return LogisticModel(weights, preprocessing, model.intercept, positive_label)


def _fit(
    features: DataFrame, n_features: int, n_documents: int, l2_penalty: float
) -> LogisticRegressionModel:
    """Fit MLlib's logistic regression with a lower bound on the feature variances.

    The solver always scales each feature by its standard deviation. For rare terms this inflates the penalty so much
    that convergence takes hundreds of passes over the data instead of a few dozen. A synthetic row with very large
    values and a negligible weight increases every variance without shifting the optimum.
    """
    variance_floor, large_value = 8 * l2_penalty, 1e9
    synthetic_row = features.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.col("id") + large_value, n_features)),
        F.lit(0.0),
        F.lit(variance_floor * n_documents / large_value**2),
    )
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, weightCol="weight"
    )
    return estimator.fit(
        features.selectExpr("features", "label", "1D AS weight").union(synthetic_row)
    )


def _linear_combination(
    columns: Sequence[str], coefficients: Sequence[float]
) -> Column:
    return sum(
        (
            F.col(name) * float(coefficient)
            for name, coefficient in zip(columns, coefficients)
        ),
        F.lit(0.0),
    )


def _orthogonal_gradient(
    rare_terms: DataFrame,
    basis_cols: list[str],
    predictions: DataFrame,
    n_documents: int,
) -> tuple[DataFrame, float]:
    """Return ``rare_terms`` with the loss ``gradient`` orthogonalized against ``basis_cols``, and its L2 norm."""
    residuals = predictions.withColumn(
        "residual", vector_to_array(F.col("probability"))[1] - F.col("label")
    )
    by_term = residuals.select("residual", F.explode("terms").alias("term")).groupBy(
        "term"
    )
    rare_terms = materialize(
        rare_terms.join(
            by_term.agg((F.sum("residual") / n_documents).alias("gradient")), "term"
        )
    )
    projections = (
        rare_terms.agg(
            *(F.sum(F.col("gradient") * F.col(name)) for name in basis_cols)
        ).first()
        if basis_cols
        else []
    )
    orthogonal = rare_terms.withColumn(
        "gradient", F.col("gradient") - _linear_combination(basis_cols, projections)
    )
    return (
        orthogonal,
        orthogonal.agg(F.expr("sqrt(sum(gradient * gradient))")).first()[0] or 0.0,
    )


def score_logistic(texts: DataFrame, model: LogisticModel) -> DataFrame:
    """Replace non-null ``text`` with ``score``, ignoring unknown terms. The other columns must form a unique key."""
    key_cols = texts.drop("text").columns
    weights = Lookup.measure(model.weights, ["term"], "frequency")
    weighted = look_up_terms(
        model.preprocessing.terms(texts), weights, model.preprocessing
    )
    margin = F.expr("nvl(sum(tf * weight), 0)") + model.intercept
    return weighted.groupBy(key_cols).agg((1 / (1 + F.exp(-margin))).alias("score"))
