"""Broadcast and salted joins for data with skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from trendmood import settings
from trendmood.workspace import materialize

# Hash table overhead per entry and per field, excluding string contents.
ENTRY_BYTES = 48
FIELD_BYTES = 8
# A key with fewer rows than this is not worth salting, however small the table.
MIN_SPLIT_ROWS = 100


def row_bytes(df: DataFrame) -> Column:
    """Estimate a row's broadcast size in bytes. Supports strings, numbers, maps of numbers and structs of these."""

    def field_bytes(value: Column, data_type: DataType) -> Column | int:
        if isinstance(data_type, StringType):
            return FIELD_BYTES + F.coalesce(F.octet_length(value), F.lit(0))
        if isinstance(data_type, MapType):
            return FIELD_BYTES + 2 * FIELD_BYTES * F.greatest(F.size(value), F.lit(0))
        if isinstance(data_type, StructType):
            return 2 * FIELD_BYTES + sum(
                field_bytes(value[field.name], field.dataType) for field in data_type
            )
        return FIELD_BYTES

    sizes = (field_bytes(F.col(field.name), field.dataType) for field in df.schema)
    return sum(sizes, F.lit(ENTRY_BYTES).cast("bigint"))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialized DataFrame to check whether it is within the broadcast limit."""
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= settings.broadcast_bytes(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``semi`` or ``anti`` join, salting the left side's hot keys to avoid skew.

    Rows are counted per key first. A key with more than half an average partition's rows is salted by row hash, and
    its rows in ``right`` are replicated for every salt value. There are at most twice as many hot keys, and extra
    replicas, as partitions. Null and unmatched keys are salted like any other. If ``left`` is expensive to compute,
    pass a cheaper projection of the same rows as ``counted``.

    If ``task_rows`` is set, the join uses enough partitions for each to get at most about that many rows of ``left``.
    """
    spark, key, counted = (
        left.sparkSession,
        list(key),
        left if counted is None else counted,
    )
    counts = counted.groupingSets([key, []], *key).agg(
        F.count("*").alias("_n"), F.expr("grouping_id() = 0 AS _is_key")
    )
    counts = materialize(counts.filter(F.col("_n") > MIN_SPLIT_ROWS))
    n_rows, max_key_rows = counts.selectExpr(
        "nvl(max(_n), 0)", "nvl(max(_n) FILTER (WHERE _is_key), 0)"
    ).first()
    min_partitions = math.ceil(n_rows / task_rows) if task_rows else 1
    n_partitions = max(min_partitions, settings.shuffle_partitions(spark))

    def join(left_df: DataFrame, right_df: DataFrame, on: list[str]) -> DataFrame:
        # Spark shuffles the left side to match the right side's partitioning, unless it can broadcast the right side.
        return left_df.join(
            right_df.repartition(n_partitions, *on) if min_partitions > 1 else right_df,
            on,
            how,
        )

    rows_per_salt = max(MIN_SPLIT_ROWS, n_rows / (2 * n_partitions))
    if max_key_rows <= rows_per_salt:
        return join(left, right, key)

    hot_counts = counts.filter(F.col("_is_key") & (F.col("_n") > rows_per_salt))
    hot_keys = F.broadcast(
        hot_counts.select(
            F.struct(*key).alias("_key"),
            F.ceil(F.col("_n") / rows_per_salt).alias("_n_parts"),
        )
    )
    n_salts = F.coalesce("_n_parts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot_keys, F.struct(*key) == F.col("_key"), "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_n_parts")

    salted_left = add_salt(left, F.pmod(F.xxhash64(*counted.columns), n_salts))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return join(salted_left, replicated_right, [*key, "_salt"]).drop("_salt")
