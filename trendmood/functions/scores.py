"""Expressions for comparing and formatting scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The score of a text or message with no positive or negative signal.
NEUTRAL_SCORE = 0.5


def round_for_comparison(value: Column | str, decimals: int = 9) -> Column:
    """Round ``value`` so that floating-point error from summation order does not affect comparisons."""
    return F.round(value, decimals)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def format_score(score: Column) -> Column:
    """Format a score as a chart label, rounding its exact binary value to two decimals. Null becomes ``nan``.

    For example, 0.615 becomes ``0.61``. Spark's ``round`` and ``bround`` use the shortest decimal representation
    and would give 0.62.
    """
    label = F.call_function("format_number", F.nanvl(score, F.lit(None)), F.lit("0.0#"))
    return F.coalesce(F.replace(label, F.lit("∞"), F.lit("inf")), F.lit("nan"))


def parse_heat(heat: Column | str) -> Column:
    """Parse the last digit sequence in a topic's heat (popularity) text, or return 0 if missing or over 12 digits."""
    digits = F.try_element_at(F.regexp_extract_all(heat, F.lit("[0-9]+"), 0), F.lit(-1))
    return F.when(F.length(digits) <= 12, digits.try_cast("bigint")).otherwise(0)
