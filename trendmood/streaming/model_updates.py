"""Incremental training of the saved model from a stream of labeled lines."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendmood.operators.corpus import extract_labeled_texts, rejected_lines
from trendmood.operators.naive_bayes import train_naive_bayes, update_naive_bayes
from trendmood.operators.preprocessing import Preprocessing
from trendmood.sources.folders import Versions
from trendmood.sources.models import load_model, model_notes, save_model
from trendmood.sources.quarantine import write_quarantine
from trendmood.streaming.batches import StreamJob, get_stream_id
from trendmood.workspace import repartition_if_small


def start_model_updates(
    lines: DataFrame,
    preprocessing: Preprocessing,
    model_path: str,
    output: str,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Add each batch's counts to the model at ``model_path`` and save the result as its next version.

    If no model exists yet, the first batch trains one with ``preprocessing``; an existing model keeps its own. Each
    version records the last applied batch id per stream, so a replayed batch is not double-counted.
    """
    # Cache the preprocessing of the version this job saved last, since its lexicon is already on the executors.
    preprocessing_cache: dict[int, Preprocessing] = {}

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        stream_id = get_stream_id(batch_df)
        write_quarantine(rejected_lines(batch_df, "train_lines"), output, batch_id)
        version = Versions(spark, model_path).latest()
        last_batch_ids = model_notes(spark, model_path) if version >= 0 else {}
        if batch_id <= last_batch_ids.get(stream_id, -1):
            return
        labeled = extract_labeled_texts(repartition_if_small(batch_df))
        if version < 0:
            model = train_naive_bayes(labeled, preprocessing)
        else:
            saved_model = load_model(
                spark, model_path, version, preprocessing.tokenizer
            )
            model = update_naive_bayes(
                replace(
                    saved_model,
                    preprocessing=preprocessing_cache.pop(
                        version, saved_model.preprocessing
                    ),
                ),
                labeled,
            )
        preprocessing_cache[
            save_model(model, model_path, {**last_batch_ids, stream_id: batch_id})
        ] = model.preprocessing

    return StreamJob("model-updates", output, every_seconds).for_each_batch(
        lines, update_model
    )
