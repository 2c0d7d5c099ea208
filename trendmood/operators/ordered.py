"""Skew-tolerant running aggregates, row numbers and top-k per group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.operators.skew import fits_broadcast
from trendmood.workspace import materialize

Order = Sequence[Column | str]


def top_k_per_group(
    rows: DataFrame, k: int, partition_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to 1,000, Spark applies the limit in each map task before the shuffle, so group size does not matter.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= k)


def with_row_number(
    rows: DataFrame, name: str, order_by: Order, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group."""
    return with_running_sum(rows, name, F.lit(1), order_by, partition_by)


def with_running_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    order_by: Order,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with each group's running sum of the non-null ``value``, including the current row."""

    def add_offset(offset: Column, local_sum: Column) -> Column:
        return F.coalesce(offset + local_sum, local_sum)

    return _with_running_aggregate(
        rows, name, value, order_by, partition_by, F.sum, add_offset, Window.currentRow
    )


def with_preceding_max(
    rows: DataFrame,
    name: str,
    value: Column,
    order_by: Order,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over the group's preceding rows, or null if there is none."""
    return _with_running_aggregate(
        rows, name, value, order_by, partition_by, F.max, F.greatest, -1
    )


def _with_running_aggregate(
    rows: DataFrame,
    name: str,
    value: Column,
    order_by: Order,
    partition_by: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    """Add a running aggregate, using a plain window for small groups and a two-stage window for skewed groups.

    The two-stage path range-partitions the rows into similarly sized partitions. Each is aggregated independently
    and then combined with the aggregate of the group's preceding partitions. Group keys must not be null.
    """

    def aggregate_over(*group_cols: str) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def aggregate_two_stage(df: DataFrame) -> DataFrame:
        # Range boundaries are sampled. Materialize so both downstream reads and task retries see the same partitions.
        partitioned = materialize(
            df.repartitionByRange(*partition_by, *order_by).withColumns(
                {
                    "_group": F.struct(*partition_by) if partition_by else F.lit(0),
                    "_slice": F.spark_partition_id(),
                }
            )
        )
        preceding_window = (
            Window.partitionBy("_group")
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            partitioned.groupBy("_group", "_slice")
            .agg(aggregate(value).alias("_own"))
            .select(
                "_group",
                "_slice",
                aggregate(F.col("_own")).over(preceding_window).alias("_before"),
            )
            .filter("_before IS NOT NULL")
        )
        # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
        return partitioned.join(
            F.broadcast(prefix_aggregates), ["_group", "_slice"], "left"
        ).select(
            *rows.columns,
            combine(F.col("_before"), aggregate_over("_group", "_slice")).alias(name)
        )

    if not partition_by:
        return aggregate_two_stage(rows)

    rows, key = materialize(rows), list(partition_by)
    skewed_keys = (
        rows.groupBy(key)
        .count()
        .filter(F.col("count") > settings.group_rows(rows.sparkSession))
        .select(key)
    )
    if skewed_keys.isEmpty():
        return rows.withColumn(name, aggregate_over(*key))
    skewed_keys = materialize(skewed_keys)
    if not fits_broadcast(skewed_keys):
        return aggregate_two_stage(rows)
    skewed_rows, non_skewed_rows = (
        rows.join(F.broadcast(skewed_keys), key, how) for how in ("semi", "anti")
    )
    return aggregate_two_stage(skewed_rows).unionByName(
        non_skewed_rows.withColumn(name, aggregate_over(*key))
    )
