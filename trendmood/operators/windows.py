"""Windowed topic means and their rankings, computed from scores with ``title, record_ts, score``.

Means are kept as partial aggregates, a count ``n`` and a sum ``total``, so batches can be merged before dividing.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.clock import add_seconds
from trendmood.functions.scores import round_for_comparison, format_score
from trendmood.operators.ordered import with_row_number

WINDOW_KEY = ["window_start", "window_end", "title"]
WINDOW_SUMS_SCHEMA = (
    "window_start timestamp, window_end timestamp, title string, n bigint, total double"
)
WINDOW_MEANS_SCHEMA = "window_start timestamp, window_end timestamp, title string, n bigint, avg_score double"
LEADERBOARD_SCHEMA = f"{WINDOW_MEANS_SCHEMA}, place int, score_label string"


@dataclass(frozen=True)
class Windowing:
    """Half-open windows of ``length`` seconds that start at every multiple of ``slide`` seconds since the epoch."""

    length: int = 30
    slide: int = 10

    def __post_init__(self):
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "The length of a window must be a positive multiple of its slide."
            )

    def windows_of(self, time_col: str) -> Column:
        return F.window(time_col, f"{self.length} seconds", f"{self.slide} seconds")

    def last_ended(self, clock: int) -> tuple[int, int]:
        """Return the start and end of the latest completed window as of ``clock``, all in epoch seconds."""
        end = clock // self.slide * self.slide
        return end - self.length, end


def sum_scores(scores: DataFrame, *key: Column | str) -> DataFrame:
    return scores.groupBy(*key).agg(
        F.count("*").alias("n"), F.sum("score").alias("total")
    )


def merge_sums(sums: DataFrame, *key: Column | str) -> DataFrame:
    return sums.groupBy(*key).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def sums_to_means(sums: DataFrame) -> DataFrame:
    """Replace ``total`` with ``avg_score``, keeping the column order."""
    return sums.withColumn("total", F.expr("total / n")).withColumnRenamed(
        "total", "avg_score"
    )


def window_sums(scores: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Return ``n`` and ``total`` per window and title, for batch or streaming input."""
    return sum_scores(scores, windowing.windows_of("record_ts"), "title").selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "title",
        "n",
        "total",
    )


def compare_live_and_final(
    scores: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Return each window's live metrics, which exclude late scores by ``arrived_at``, and its final metrics.

    A window is shown live only from its end until the next window ends.
    """
    on_time_score = F.when(
        F.col("arrived_at") < add_seconds("window.end", windowing.slide), F.col("score")
    )
    return (
        scores.withColumn("window", windowing.windows_of("record_ts"))
        .groupBy(F.col("window.end").alias("window_end"), "title")
        .agg(
            F.count(on_time_score).alias("n_shown"),
            F.avg(on_time_score).alias("shown_score"),
            F.count("*").alias("n_final"),
            F.avg("score").alias("final_score"),
        )
    )


def between_seconds(time_col: str, start: int, end: int) -> Column:
    """Return ``start <= time_col < end`` for bounds in epoch seconds, in a form that allows predicate pushdown."""
    return F.expr(
        f"{time_col} >= timestamp_seconds({start}) AND {time_col} < timestamp_seconds({end})"
    )


def window_bounds(start: int, end: int) -> list[Column]:
    return [
        F.expr(f"timestamp_seconds({start}) AS window_start"),
        F.expr(f"timestamp_seconds({end}) AS window_end"),
    ]


def latest_window(
    scores: DataFrame, clock: int, windowing: Windowing = Windowing()
) -> DataFrame:
    """Return each title's mean in the latest completed window as of ``clock``. Only that time range is read."""
    start, end = windowing.last_ended(clock)
    recent_scores = scores.filter(between_seconds("record_ts", start, end))
    return sums_to_means(sum_scores(recent_scores, *window_bounds(start, end), "title"))


def rank_topics(means: DataFrame) -> DataFrame:
    """Add each title's rank in its window as ``place``, by descending mean and then title, and its ``score_label``."""
    with_sort_key = means.withColumn("merit", round_for_comparison("avg_score", 12))
    ranked = with_row_number(
        with_sort_key, "place", [F.desc("merit"), "title"], ["window_end"]
    ).drop("merit")
    return ranked.withColumns(
        {
            "place": F.col("place").cast("int"),
            "score_label": format_score(F.col("avg_score")),
        }
    )


def leaderboard_series(leaderboard: DataFrame, bars_per_chart: int = 50) -> DataFrame:
    """Return parallel ``titles`` and ``score_labels`` arrays for each window's bar chart, in rank order.

    A window with more than ``bars_per_chart`` topics is paginated across rows, numbered from 0 in ``chart_no``.
    """
    return (
        leaderboard.groupBy(
            "window_start",
            "window_end",
            F.expr(f"int((place - 1) DIV {bars_per_chart}) AS chart_no"),
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, title, score_label))) AS bars"
            )
        )
        .selectExpr(
            "* EXCEPT (bars)",
            "bars.title AS titles",
            "bars.score_label AS score_labels",
        )
    )
