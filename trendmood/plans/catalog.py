"""Lookup of the predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from trendmood.plans import feed, model, pages, posts, streams, text

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (text, model, posts, pages, feed, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def queries_with_sql() -> list[str]:
    return [
        name
        for name in all_queries()
        if (files(__package__) / "sql" / f"{name}.sql").is_file()
    ]


def load_reference_sql(name: str) -> str:
    """Load a query's equivalent DuckDB SQL, which reads views named after the tables and is not designed to scale.

    In the files under ``sql/``, ``${other}`` expands to the statement in ``other.sql``.
    """
    statement = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_reference_sql(match[1])})", statement
    )
