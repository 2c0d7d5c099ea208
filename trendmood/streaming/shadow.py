"""Shadow scoring: run a candidate model alongside the live model on the same stream of posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.operators.naive_bayes import SentimentModel, classify_terms, label_array
from trendmood.sources import folders
from trendmood.sources.models import load_model
from trendmood.streaming.batches import StreamJob
from trendmood.workspace import repartition_if_small

_SCHEMA = "post_id bigint, label int, live_probability double, shadow_probability double, live_label int, shadow_label int"


def start_shadow_scoring(
    posts: DataFrame,
    live_path: str,
    shadow_path: str,
    output: str,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Write both models' class probabilities and predictions for every post with non-null text, exactly once.

    Each model uses the preprocessing it was trained with. A class missing from a model has a null probability.
    """
    live_model, shadow_model = (
        load_model(posts.sparkSession, path) for path in (live_path, shadow_path)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = repartition_if_small(batch_df)
        predictions = _predict_posts(batch_df, live_model, "live").join(
            _predict_posts(batch_df, shadow_model, "shadow"), "post_id"
        )
        pairs = F.map_zip_with(
            "live",
            "shadow",
            lambda _, live_prob, shadow_prob: F.array(live_prob, shadow_prob),
        )
        by_class = predictions.select("*", F.explode(pairs).alias("label", "pair"))
        probability_exprs = (
            "pair[0] AS live_probability",
            "pair[1] AS shadow_probability",
        )
        scores = by_class.selectExpr(
            "post_id", "label", *probability_exprs, "live_label", "shadow_label"
        )
        folders.append_batch(scores, f"{output}/shadow_scores", batch_id)

    posts_with_text = posts.select("post_id", "text").filter("text IS NOT NULL")
    return StreamJob("shadow", output, every_seconds).for_each_batch(
        posts_with_text, score_batch
    )


def read_shadow_scores(spark: SparkSession, output: str) -> DataFrame:
    return folders.read_output(spark, f"{output}/shadow_scores", _SCHEMA)


def _predict_posts(posts: DataFrame, model: SentimentModel, prefix: str) -> DataFrame:
    probs_by_label = F.map_from_arrays(label_array(model.labels), "probabilities")
    classified = classify_terms(model.preprocessing.terms(posts), model)
    return classified.select(
        "post_id",
        probs_by_label.alias(prefix),
        F.col("predicted_label").alias(f"{prefix}_label"),
    )
