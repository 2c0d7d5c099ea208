"""Quarantine table for invalid input, so that a bad row neither fails the job nor is silently dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.sources import folders

SCHEMA = "source string, row_id bigint, item_pos int, reason string, raw binary"


def as_rejects(
    df: DataFrame,
    source: str,
    row_id: str,
    reason: str | Column,
    item_pos: str | None = None,
    raw: str | None = None,
) -> DataFrame:
    """Convert ``df`` to the quarantine schema.

    ``row_id``, ``item_pos`` and ``raw`` name the columns that hold the input row id, the position of the invalid
    item within that row, and the raw payload.
    """
    return df.select(
        F.lit(source).alias("source"),
        F.col(row_id).alias("row_id"),
        (F.col(item_pos) if item_pos else F.lit(None)).cast("int").alias("item_pos"),
        F.lit(reason).alias("reason"),
        (F.col(raw) if raw else F.lit(None)).cast("binary").alias("raw"),
    )


def quarantine_path(output: str) -> str:
    return f"{output}/quarantine"


def write_quarantine(
    rejects: DataFrame, output: str, batch_id: int | None = None
) -> None:
    """Write ``rejects`` under a job's ``output`` directory, once per ``batch_id`` or as a new batch if it is omitted.

    Nothing is written if ``rejects`` is empty. In strict mode, any rejected row raises ``ValueError`` instead,
    failing the job before it publishes any output for that input.
    """
    spark = rejects.sparkSession
    path = quarantine_path(output)
    if not (reject := rejects.first()):
        return
    if settings.is_strict(spark):
        raise ValueError(
            f"Row {reject.row_id} of {reject.source} is unusable: {reject.reason}"
        )
    if batch_id is None:
        batch_id = folders.last_batch(spark, path) + 1
    folders.append_batch(rejects.hint("rebalance"), path, batch_id)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read all quarantined rows under ``output``. ``batch`` identifies the micro-batch or run that rejected them."""
    return folders.read_output(
        spark, quarantine_path(output), f"{SCHEMA}, batch bigint"
    )
