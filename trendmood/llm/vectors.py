"""Helpers for reading embedding tables, shared by the vector search operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.llm import ragged
from trendmood.llm.frames import sample_key, sample_by_key
from trendmood.workspace import materialize


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component. Spark sorts NaN above infinity."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``vec_id`` and keep the greatest row for each id.

    Ids are counted first, so vectors are shuffled only if there are duplicates.
    """
    df = df.filter("vec_id IS NOT NULL").withColumn(
        "vec_id", F.col("vec_id").cast("bigint")
    )
    if df.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return df
    max_row = F.max(F.struct(*df.drop("vec_id").columns))
    return materialize(
        df.groupBy("vec_id").agg(max_row.alias("row")).select("vec_id", "row.*")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding shorter ones."""
    values, bounds = ragged.from_list_array(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    if len(values) == len(vectors) * dimension:
        return values.reshape(len(vectors), dimension)
    matrix = np.zeros((len(vectors), dimension), values.dtype)
    matrix[np.arange(dimension) < np.diff(bounds)[:, None]] = values
    return matrix


def sample_matrix(df: DataFrame, limit: int) -> tuple[np.ndarray, int]:
    """Sample up to ``limit`` values from the ``vector`` column of a materialized table.

    Return the sample as a matrix as wide as the table's longest vector, along with the table's row count.
    """
    n_rows, dimension = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    key = sample_key("vec_id")
    sample = (
        sample_by_key(df, key, n_rows, limit)
        .orderBy(key)
        .limit(limit)
        .select("vector")
        .toArrow()
    )
    return as_matrix(sample["vector"], dimension or 1), n_rows
