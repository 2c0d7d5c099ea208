"""Evaluation metrics for held-out predictions with the columns ``label``, ``predicted_label`` and ``score``.

Each metric first aggregates the predictions to counts, so only the counts are shuffled. A zero denominator yields 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.scores import round_for_comparison, safe_divide
from trendmood.operators.naive_bayes import collect_classes, label_array
from trendmood.operators.ordered import with_running_sum
from trendmood.workspace import materialize

REPORT_SCHEMA = "row_name string, precision_score double, recall_score double, f1_score double, support bigint, accuracy double"


def is_positive(positive_label: int | None) -> Column:
    return F.col("label").eqNullSafe(F.lit(positive_label))


def _score_bucket(n_buckets: int) -> Column:
    """Return the score's bucket index for buckets of width ``1 / n_buckets``, using exact decimal arithmetic."""
    return F.floor(
        round_for_comparison("score").cast("decimal(10, 9)") * n_buckets
    ).cast("int")


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro and weighted averages, and overall accuracy.

    The classes are the union of the true and predicted labels.
    """
    unpivoted = predictions.selectExpr(
        "label <=> predicted_label AS is_correct",
        "stack(2, label, true, predicted_label, false) AS (class, is_truth)",
    )
    per_class = materialize(
        unpivoted.filter("class IS NOT NULL")
        .groupBy("class")
        .agg(
            F.count_if("is_truth").alias("support"),
            F.expr("count_if(NOT is_truth) AS n_predicted"),
            F.expr("count_if(is_truth AND is_correct) AS n_correct"),
        )
    )
    accuracy = per_class.agg(safe_divide(F.sum("n_correct"), F.sum("support"))).first()[
        0
    ]
    metrics = {
        "precision_score": safe_divide("n_correct", "n_predicted"),
        "recall_score": safe_divide("n_correct", "support"),
        "f1_score": safe_divide(
            F.expr("2 * n_correct"), F.expr("n_predicted + support")
        ),
    }
    # Each class contributes to three report rows: its own, the macro average and the support-weighted average.
    report_rows = "stack(3, string(class), 1L, 'macro avg', 1L, 'weighted avg', support) AS (row_name, weight)"
    return (
        per_class.selectExpr("*", report_rows)
        .groupBy("row_name")
        .agg(
            *(
                safe_divide(F.sum(value * F.col("weight")), F.sum("weight")).alias(name)
                for name, value in metrics.items()
            ),
            F.sum("support").alias("support"),
            F.lit(accuracy).alias("accuracy"),
        )
    )


def confusion_cells(predictions: DataFrame) -> DataFrame:
    """Return each confusion matrix cell's count ``n`` and ``share`` of the true class, including empty cells."""
    pair_counts = materialize(predictions.groupBy("label", "predicted_label").count())
    classes = (
        pair_counts.selectExpr("explode(array(label, predicted_label)) AS label")
        .dropna()
        .distinct()
    )
    labels = label_array([row.label for row in collect_classes(classes)])
    # Add zero-count cells so that classes that only occur as predictions still get a matrix row.
    cells = pair_counts.union(
        pair_counts.selectExpr("predicted_label", "predicted_label", "0L").dropna()
    )
    n = F.sum(
        F.when(F.col("predicted_label") == F.col("column"), F.col("count")).otherwise(0)
    )
    return (
        cells.withColumn("column", F.explode(labels))
        .groupBy("label", "column")
        .agg(n.alias("n"), safe_divide(n, F.sum("count")).alias("share"))
        .withColumnRenamed("column", "predicted_label")
    )


def precision_by_threshold(
    predictions: DataFrame, positive_label: int | None
) -> DataFrame:
    """Compute confusion counts, precision and recall at inclusive score thresholds of 0, 1, ... 100 percent."""
    bucket_counts = predictions.groupBy(
        F.coalesce(_score_bucket(100), F.lit(-1)).alias("reached"),
        is_positive(positive_label).alias("is_positive"),
    ).count()
    # Add a zero-count row so that all thresholds are returned even when there are no predictions.
    bucket_counts = bucket_counts.union(
        predictions.sparkSession.sql("SELECT 0, false, 0L")
    )
    return (
        bucket_counts.selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .groupBy("threshold_pct")
        .agg(
            F.expr("sum(if(reached >= threshold_pct AND is_positive, count, 0)) AS tp"),
            F.expr(
                "sum(if(reached >= threshold_pct AND NOT is_positive, count, 0)) AS fp"
            ),
            F.expr("sum(if(reached < threshold_pct AND is_positive, count, 0)) AS fn"),
            F.expr(
                "sum(if(reached < threshold_pct AND NOT is_positive, count, 0)) AS tn"
            ),
        )
        .withColumn("precision_score", safe_divide("tp", F.expr("tp + fp")))
        .withColumn("recall_score", safe_divide("tp", F.expr("tp + fn")))
    )


def ranking_quality(predictions: DataFrame, positive_label: int | None) -> DataFrame:
    """Return one row with the exact ROC AUC (ties count as half) and the Brier score.

    A running sum over the distinct scores counts the negatives ranked below each positive, avoiding a pairwise join.
    """
    positive = is_positive(positive_label)
    score_counts = predictions.groupBy(
        round_for_comparison("score").alias("score")
    ).agg(
        F.count_if(positive).alias("positives"),
        F.count_if(~positive).alias("negatives"),
    )
    concordant_pairs = "positives * (negatives_so_far - negatives / 2)"
    squared_errors = "positives * pow(1 - score, 2) + negatives * pow(score, 2)"
    return with_running_sum(
        score_counts, "negatives_so_far", F.col("negatives"), ["score"]
    ).selectExpr(
        "coalesce(sum(positives), 0) AS n_positive",
        "coalesce(sum(negatives), 0) AS n_negative",
        f"try_divide(sum({concordant_pairs}), double(sum(positives)) * sum(negatives)) AS auc",
        f"try_divide(sum({squared_errors}), sum(positives + negatives)) AS brier",
    )


def calibration_bins(
    predictions: DataFrame, positive_label: int | None, n_bins: int = 10
) -> DataFrame:
    """Return the mean score and positive rate for each of ``n_bins`` score bins, including empty bins."""
    binned = predictions.filter("score IS NOT NULL").select(
        F.least(_score_bucket(n_bins), F.lit(n_bins - 1)).alias("score_bin"),
        "score",
        is_positive(positive_label).cast("double").alias("target"),
    )
    all_bins = predictions.sparkSession.range(0, n_bins, numPartitions=1).selectExpr(
        "int(id) AS score_bin"
    )
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("score_bin")
        .agg(
            F.count("score").alias("n"),
            F.avg("score").alias("mean_score"),
            F.avg("target").alias("positive_share"),
        )
    )
