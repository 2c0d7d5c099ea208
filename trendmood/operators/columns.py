"""Helper for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` once per row however often it is referenced downstream.

    Predicate pushdown inlines a projected expression into the filter, which for a parser means parsing every row
    again. Spark does not push filters on a generator's output below the generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
