"""Helpers for keeping intermediate results in shared storage so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from trendmood.memory import release_if_due
from trendmood.sources import folders

logger = logging.getLogger(__name__)

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_output_folder: ContextVar[str | None] = ContextVar("output_folder", default=None)


@cache
def _get_temporary_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that is created on first use and removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="trendmood-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session falls back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{_get_temporary_folder().name}"


def make_unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for temporary data that is needed only while the job runs."""
    return make_unique_path(_scratch_scope.get() or get_shared_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context under a new folder, and delete that folder on exit."""
    folder = make_scratch_path(spark, "scratch")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folders.remove_owned_folder(spark, folder)


def get_output_folder(spark: SparkSession) -> str:
    """Return a built-in query's output folder: the one set by :func:`storing_in`, or a new path in shared storage."""
    folder = _output_folder.get() or make_unique_path(
        get_shared_folder(spark), "output"
    )
    logger.info("Storing models, tables and quarantined rows in %s", folder)
    return folder


@contextmanager
def storing_in(folder: str | None) -> Iterator[None]:
    """Set the folder where built-in queries run in this context store their models and tables."""
    token = _output_folder.set(folder)
    try:
        yield
    finally:
        _output_folder.reset(token)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage."""
    spark = rows.sparkSession
    path = make_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    release_if_due(spark)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_small(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions; otherwise avoid the shuffle.

    A streaming DataFrame has no partition count, so pass a batch read of the same files as ``sized_like``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if sized_like is None else sized_like).rdd.getNumPartitions()
    return df.repartition(parallelism) if num_partitions < parallelism else df
