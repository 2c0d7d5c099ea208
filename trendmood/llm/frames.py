"""DataFrame and column helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.operators.components import connected_components

_HASH_RANGE = 2**62
_TARGET_PARTITION_BYTES = 128 * 2**20


class PassthroughColumns:
    """The columns that an operator passes through unchanged: all except those in ``replaced``.

    Selecting ``hidden`` gives the columns not in ``used`` temporary aliases that cannot collide with the operator's
    own columns. Selecting ``restored`` restores the original names.
    """

    def __init__(
        self, rows: DataFrame, replaced: Sequence[str] = (), used: Sequence[str] = ()
    ):
        columns = rows.drop(*replaced).columns if replaced else rows.columns
        aliases = {
            name: name if name.lower() in used else f"carried_{i}"
            for i, name in enumerate(columns)
        }
        self.hidden = [
            F.col("`" + name.replace("`", "``") + "`").alias(alias)
            for name, alias in aliases.items()
        ]
        self.restored = [F.col(alias).alias(name) for name, alias in aliases.items()]


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of ``struct_column`` as columns. The struct is evaluated once, even if a filter uses them."""
    passthrough = PassthroughColumns(
        rows, rows.select(struct_column).schema[0].dataType.names
    )
    return rows.select(
        *passthrough.hidden, F.explode(F.array(struct_column)).alias("result")
    ).select(*passthrough.restored, "result.*")


def coalesce_scan(scan: DataFrame) -> DataFrame:
    """Resize a scan's partitions towards Spark's default split size while keeping all cores busy.

    Each task tokenizes its own distinct words, so smaller splits repeat much of that work.
    """
    spark = scan.sparkSession
    n_splits = scan.rdd.getNumPartitions()
    cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if n_splits < cores:
        return scan.repartition(cores)
    return scan.coalesce(
        cores * math.ceil(n_splits * split_bytes / _TARGET_PARTITION_BYTES / cores)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order functions.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sample_key(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE))


def sample_by_key(
    rows: DataFrame, key: Column, n_rows: int, sample_size: int
) -> DataFrame:
    """Sample about ``sample_size`` of the ``n_rows`` rows by :func:`sample_key`, independently of partitioning."""
    return rows.filter(key <= _HASH_RANGE * sample_size // max(n_rows, sample_size))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given materialized id pairs, return each non-root ``node`` with the smallest id in its component as ``root``.

    Each task first contracts its edges locally, so partitions are made as large as the per-task row limit allows.
    """
    n_tasks = math.ceil(edges.count() / settings.group_rows(edges.sparkSession))
    return connected_components(edges.coalesce(max(n_tasks, 1)))


def with_component_id(
    rows: DataFrame, components: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the smallest id in the connected component of ``id_column``."""
    joined = rows.join(components.toDF(id_column, output_column), id_column, "left")
    return joined.withColumn(output_column, F.coalesce(output_column, id_column))
