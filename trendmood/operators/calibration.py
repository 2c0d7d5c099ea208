"""Calibration of the classifier's overconfident scores, so that topic means estimate the fraction of positive posts."""

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.functions.scores import round_for_comparison
from trendmood.operators.evaluation import is_positive
from trendmood.sources.folders import empty_dataframe
from trendmood.workspace import materialize

CURVE_SCHEMA = "score double, calibrated double"


def fit_calibration(predictions: DataFrame, positive_label: int | None) -> DataFrame:
    """Fit an isotonic regression of the positive rate on ``score`` and return the curve's breakpoints.

    Each fitted value is a distinct ratio of row counts, so n rows yield at most about n ** (2 / 3) breakpoints.
    """
    by_score = predictions.where("score IS NOT NULL").groupBy(
        round_for_comparison("score").alias("features")
    )
    positive_rate = F.avg(is_positive(positive_label).cast("double")).alias("label")
    score_stats = materialize(by_score.agg(positive_rate, F.count("*").alias("weight")))
    if score_stats.isEmpty():
        return empty_dataframe(predictions.sparkSession, CURVE_SCHEMA)
    model = IsotonicRegression(weightCol="weight").fit(score_stats)
    curve = pa.table(
        {"score": model.boundaries.toArray(), "calibrated": model.predictions.toArray()}
    )
    return predictions.sparkSession.createDataFrame(curve)


def calibrated_topic_means(scores: DataFrame, curve: DataFrame) -> DataFrame:
    """Return the raw and calibrated mean ``score`` per ``title``. Calibration clamps scores to the curve's range."""
    breakpoints = [
        column.to_numpy() for column in curve.toArrow().sort_by("score").columns
    ]

    @F.arrow_udf("double")
    def interpolate(values: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(values.to_numpy(zero_copy_only=False), *breakpoints),
            from_pandas=True,
        )

    calibrated = (
        interpolate(round_for_comparison("score"))
        if len(breakpoints[0])
        else F.lit(None).cast("double")
    )
    return scores.groupBy("title").agg(
        F.count("*").alias("n_posts"),
        F.avg("score").alias("raw_mean"),
        F.avg(calibrated).alias("calibrated_mean"),
    )
