"""Brute-force, pure-Python reference implementations of the queries. They share no code with the library.

Each function named after a query takes :class:`~tests.brute_force.tables.Tables` and returns the expected rows as
tuples, with timestamps in microseconds since the epoch.
"""

from tests.brute_force import feed, model, pages, posts, text


def expected_rows(query: str):
    """Return the reference implementation of ``query``, or None if the query has no exact result."""
    implementations = (
        getattr(module, query, None) for module in (text, model, posts, pages, feed)
    )
    return next(filter(None, implementations), None)
