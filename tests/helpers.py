"""Helpers for comparing results and temporarily overriding Spark configuration."""

import math
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tests.brute_force.tables import arrow_to_rows
from trendmood.settings import BROADCAST_BYTES, GROUP_ROWS

# Limits low enough that even the small test tables are too large to broadcast or to sort in a single task.
LOW_LIMIT_CONF = {
    BROADCAST_BYTES: "600",
    GROUP_ROWS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return arrow_to_rows(df.toArrow())


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-15)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a float tolerance for differences in summation order."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
