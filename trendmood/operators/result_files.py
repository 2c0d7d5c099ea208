"""Parse archived CSV exports of the live results, stored as one whole file per row.

Each file has a header followed by lines containing an index, a window repr, a title and a mean score. Files are
parsed, sorted and converted to chart series within their own row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.scores import format_score
from trendmood.functions.text import DECIMAL_NUMBER
from trendmood.operators.columns import with_column_once
from trendmood.sources.quarantine import as_rejects

_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_TIME_PATTERN = r"datetime\.datetime\((0*[1-9]\d{0,3}), (\d\d?), (\d\d?), (\d\d?), (\d\d?)(?:, ([0-5]?\d))?\)"
_LINE_PATTERN = rf'\A{_FIELD_PATTERN},"Row\(start={_TIME_PATTERN}, end={_TIME_PATTERN}\)",{_FIELD_PATTERN},(?<quote>"?)({DECIMAL_NUMBER})?\k<quote>\r?\n\z'
# Index of the first capture group for each field, followed by the total number of groups.
_START = 3
_END = 9
_TITLE = 15
_SCORE = 18
_N_GROUPS = 18


def _extract_groups(line: Column) -> Column:
    """Extract all capture groups in one match, indexed by group number. Non-matching lines yield a shorter array."""
    return F.split(
        F.regexp_replace(
            line, _LINE_PATTERN, "".join(f"\n${n + 1}" for n in range(_N_GROUPS))
        ),
        "\n",
    )


def _typed_line(groups: Column) -> Column:
    def parse_timestamp(first_group: int) -> Column:
        *fields, seconds = (
            F.get(groups, first_group + offset).try_cast("int") for offset in range(6)
        )
        return F.try_make_timestamp(
            *fields, F.coalesce(seconds, F.lit(0)), F.lit("UTC")
        )

    quoted_title = F.get(groups, _TITLE)
    unquoted_title = F.get(groups, _TITLE + 1)
    return F.struct(
        parse_timestamp(_START).alias("window_start"),
        parse_timestamp(_END).alias("window_end"),
        F.concat(
            F.replace(quoted_title, F.lit('""'), F.lit('"')), unquoted_title
        ).alias("title"),
        F.get(groups, _SCORE).try_cast("double").alias("avg_score"),
    )


def _null_if_invalid(line: Column) -> Column:
    return F.when(line.window_start.isNotNull() & line.window_end.isNotNull(), line)


def parse_result_files(files: DataFrame) -> DataFrame:
    """Return ``export_id`` and the parsed ``lines``, skipping the header. Truncated or malformed lines become null."""
    raw_lines = F.regexp_extract_all(
        F.nvl("csv_text", F.lit("")), F.lit(r"(?<=\n)(?:[^\n]*+\n|[^\n]++)"), 0
    )
    lines = F.transform(
        F.transform(F.transform(raw_lines, _extract_groups), _typed_line),
        _null_if_invalid,
    )
    return with_column_once(files, "lines", lines).select("export_id", "lines")


def result_lines(parsed: DataFrame) -> DataFrame:
    """Explode parsed files into one row per line, numbered from 1. All four data fields are null for invalid lines."""
    return parsed.selectExpr(
        "export_id", "posexplode(lines) AS (pos, line)"
    ).selectExpr(
        "export_id", "pos + 1 AS line_no", "line IS NOT NULL AS is_valid", "line.*"
    )


def rejected_result_lines(parsed: DataFrame) -> DataFrame:
    invalid = result_lines(parsed).filter("NOT is_valid")
    return as_rejects(
        invalid,
        "result_files",
        "export_id",
        "cut_or_malformed_line",
        item_pos="line_no",
    )


def chart_series(parsed: DataFrame) -> DataFrame:
    """Build parallel ``titles`` and ``score_labels`` arrays for each file.

    Entries are sorted by mean score descending with nulls last, then by title.
    """
    sorted_bars = F.expr(
        """sort_array(transform(array_compact(lines), line -> named_struct(
               'is_missing', line.avg_score IS NULL, 'demerit', -line.avg_score, 'title', line.title,
               'avg_score', line.avg_score)))"""
    )
    return parsed.withColumn("bars", sorted_bars).select(
        "export_id",
        F.col("bars.title").alias("titles"),
        F.transform("bars.avg_score", format_score).alias("score_labels"),
    )
