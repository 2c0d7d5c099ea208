"""Chart series from CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from trendmood.operators.result_files import (
    chart_series,
    parse_result_files,
    rejected_result_lines,
)
from trendmood.operators.windows import (
    WINDOW_MEANS_SCHEMA,
    leaderboard_series,
    rank_topics,
)
from trendmood.sources.exports import read_snapshot
from trendmood.sources.quarantine import write_quarantine
from trendmood.workspace import materialize, repartition_if_small


def chart_live_export(spark: SparkSession, output: str) -> DataFrame:
    """Return the titles and score labels from the live job's current export under ``output``."""
    return leaderboard_series(
        rank_topics(read_snapshot(spark, output, WINDOW_MEANS_SCHEMA))
    )


def chart_result_files(files: DataFrame, output: str) -> DataFrame:
    """Return titles and score labels per archived file. Quarantine truncated and malformed lines under ``output``."""
    parsed = materialize(parse_result_files(repartition_if_small(files)))
    write_quarantine(rejected_result_lines(parsed), output)
    return chart_series(parsed)
