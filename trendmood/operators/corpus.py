"""Line parsers for labelled corpus files and stop word lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.functions.text import UNICODE_SPACE, strip
from trendmood.operators.columns import with_column_once
from trendmood.sources.quarantine import as_rejects


def parse_labeled_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of the form ``id,label,text``, adding the columns ``is_valid, source_id, label, text``.

    The format is not CSV: only the first two commas are delimiters, and quotes are literal. A line is valid if it has
    both commas and its label is a 32-bit integer. All three parsed fields are null for invalid lines.
    """
    label_text = strip(F.get("fields", 1), UNICODE_SPACE)
    label = F.when(
        (F.size("fields") == 3) & label_text.rlike(r"\A[+-]?[0-9]+\z"),
        label_text.try_cast("int"),
    )
    is_valid = F.col("label").isNotNull()
    return with_column_once(
        lines.withColumn("fields", F.split("raw_line", ",", 3)), "label", label
    ).select(
        *lines.columns,
        is_valid.alias("is_valid"),
        F.when(is_valid, F.get("fields", 0)).alias("source_id"),
        "label",
        F.when(is_valid, F.get("fields", 2)).alias("text"),
    )


def extract_labeled_texts(lines: DataFrame) -> DataFrame:
    """Return ``line_id, label, text`` for each valid line."""
    return (
        parse_labeled_lines(lines).filter("is_valid").select("line_id", "label", "text")
    )


def rejected_lines(lines: DataFrame, source: str) -> DataFrame:
    """Return the invalid lines in the quarantine schema."""
    invalid = parse_labeled_lines(lines).filter("NOT is_valid")
    reason = F.when(F.col("raw_line").like("%,%,%"), "bad_label").otherwise(
        "too_few_fields"
    )
    return as_rejects(invalid, source, "line_id", reason, raw="raw_line")


def parse_stop_words(lines: DataFrame) -> DataFrame:
    """Return the stripped ``word`` from each non-blank line of a stop word list. Duplicates are kept."""
    return lines.select(strip("raw_line").alias("word")).filter("word != ''")
