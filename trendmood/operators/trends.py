"""Topic sentiment distributions and trends, computed from scores with ``title, record_ts, score``.

Scores are pre-aggregated per title and period. A window partitioned by title therefore has at most one row per
period, however many records the title has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmood.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    period_number,
    period_start,
    utc_day,
    format_utc,
)
from trendmood.functions.scores import round_for_comparison
from trendmood.operators.lookup import Lookup
from trendmood.operators.ordered import with_running_sum
from trendmood.operators.windows import Windowing, merge_sums, sums_to_means, sum_scores
from trendmood.workspace import materialize

BURST_GAP_SECONDS = 60
BURST_SUMS_SCHEMA = (
    "title string, burst_start timestamp, burst_end timestamp, n bigint, total double"
)

# After this many half-lives a weight has decayed to 1e-77 of a new one, far below double precision.
_HALF_LIVES_PER_ERA = 256


def roll_up_scores(scores: DataFrame) -> DataFrame:
    """Return means by UTC hour, by day and overall, per title and across titles. Only the hourly sums are expanded."""
    hourly = sum_scores(
        scores,
        period_start("record_ts", SECONDS_PER_HOUR).alias("hour"),
        F.col("title").alias("topic"),
    )
    grains = "stack(3, 'hour', left(hour, 13), 'day', left(hour, 10), 'total', '') AS (grain, period_key)"
    scopes = "stack(2, false, topic, true, '') AS (all_titles, title)"
    expanded = (
        hourly.withColumn("hour", format_utc("hour"))
        .selectExpr("*", grains)
        .selectExpr("*", scopes)
    )
    return sums_to_means(
        merge_sums(expanded, "grain", "period_key", "all_titles", "title")
    )


def decompose_sentiment_changes(scores: DataFrame) -> DataFrame:
    """Decompose the change in the overall mean since the previous day with scores into two effects per title.

    ``tone_effect`` is the rate effect, from a change in the title's own mean. ``attention_effect`` is the mix effect,
    from a change in its share of the scores while its mean differed from the overall mean. A day's effects sum to
    its ``mood_change``.
    """
    sums = materialize(
        sum_scores(scores, utc_day("record_ts").alias("utc_day"), "title")
    )
    # There is one row per day, so the unpartitioned window and the broadcasts stay small.
    day_window = Window.orderBy("utc_day")
    days = merge_sums(sums, "utc_day").selectExpr(
        "utc_day", "n AS day_n", "total / n AS mood"
    )
    days = days.withColumns(
        {
            "next_day": F.lead("utc_day").over(day_window),
            "earlier_mood": F.lag("mood").over(day_window),
        }
    )
    comparison_days = (
        "stack(2, utc_day, true, next_day, false) AS (compared_on, is_current)"
    )
    day_over_day = (
        sums.join(F.broadcast(days), "utc_day")
        .selectExpr("title", "n / day_n AS part", "total / n AS mean", comparison_days)
        .groupBy(F.col("compared_on").alias("utc_day"), "title")
        .agg(
            F.expr("sum(if(is_current, part, 0)) AS share"),
            F.expr("sum(if(is_current, 0, part)) AS previous_share"),
            F.expr("max(mean) FILTER (WHERE is_current) AS avg_score"),
            F.expr("max(mean) FILTER (WHERE NOT is_current) AS previous_score"),
        )
    )
    effects = {
        "tone_effect": "share * nvl(avg_score - previous_score, 0)",
        "attention_effect": "(share - previous_share) * (nvl(previous_score, avg_score) - earlier_mood)",
        "mood_change": "mood - earlier_mood",
    }
    return day_over_day.join(
        F.broadcast(days.filter("earlier_mood IS NOT NULL")), "utc_day"
    ).selectExpr(
        *day_over_day.columns,
        *(
            f"if(abs({expr}) < 1e-12, 0, {expr}) AS {name}"
            for name, expr in effects.items()
        ),
    )


def polarization(
    scores: DataFrame, negative_threshold: float = 0.2, positive_threshold: float = 0.8
) -> DataFrame:
    """Return each title's mean, exact median, negative and positive shares, and twice the smaller share.

    Spark's ``median`` would hold all of a title's scores in one task. Instead, a quantile sketch brackets the median,
    and only the few scores inside the bracket are sorted.
    """
    scores = materialize(scores.select("title", "score"))
    # The sketch's rank error is at most 1 / 10000, well within the bracket's margin of 5 / 10000.
    summaries = materialize(
        scores.groupBy("title").agg(
            F.count("*").alias("n"),
            F.avg("score").alias("avg_score"),
            (F.count_if(F.col("score") <= negative_threshold) / F.count("*")).alias(
                "negative_share"
            ),
            (F.count_if(F.col("score") >= positive_threshold) / F.count("*")).alias(
                "positive_share"
            ),
            F.expr("percentile_approx(score, array(0.4995, 0.5005), 10000) AS bracket"),
        )
    )
    summaries = summaries.selectExpr(
        "* EXCEPT (bracket)", "bracket[0] AS low", "bracket[1] AS high"
    )
    # Collapse the scores on each side of the bracket into one bin, represented by the score nearest the bracket.
    score_bin = F.expr(
        "CASE WHEN score < low THEN double('-inf') WHEN score > high THEN double('inf') ELSE score END"
    )
    histogram = (
        Lookup.measure(summaries, ["title"], "n")
        .attach(scores)
        .groupBy(*summaries.columns, score_bin.alias("level"))
        .agg(
            F.count("*").alias("n_level"),
            F.expr("if(max(score) < low, max(score), min(score)) AS nearest"),
        )
    )
    ranked = with_running_sum(
        histogram, "last_rank", F.col("n_level"), ["level"], ["title"]
    )
    lower, upper = (
        f"min(nearest) FILTER (WHERE last_rank >= {rank})"
        for rank in ("(n + 1) DIV 2", "n DIV 2 + 1")
    )
    return (
        ranked.groupBy(summaries.columns)
        .agg(F.expr(f"({lower} + {upper}) / 2 AS median_score"))
        .select(
            "title",
            "n",
            "avg_score",
            "median_score",
            "negative_share",
            "positive_share",
        )
        .withColumn("polarization", 2 * F.least("negative_share", "positive_share"))
    )


def partial_burst_sums(
    scores: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each title's scores into periods of ``gap_seconds``. A period never spans two bursts."""
    return (
        scores.groupBy("title", period_number("record_ts", gap_seconds).alias("period"))
        .agg(
            F.min("record_ts").alias("burst_start"),
            F.max("record_ts").alias("burst_end"),
            F.count("*").alias("n"),
            F.sum("score").alias("total"),
        )
        .drop("period")
    )


def join_bursts(pieces: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Sessionize by title, merging partial or complete bursts that overlap or are at most ``gap_seconds`` apart."""
    title_window = Window.partitionBy("title").orderBy("burst_start")
    max_previous_end = F.max("burst_end").over(
        title_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "opens", F.col("burst_start") > add_seconds(max_previous_end, gap_seconds)
        )
        .withColumn("burst_no", F.count_if("opens").over(title_window))
        .groupBy("title", "burst_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
        )
        .drop("burst_no")
    )


def detect_sentiment_swings(
    scores: DataFrame, min_change: float = 0.2, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Compare each burst's mean with that of the title's previous burst, and label it up, down or steady."""
    title_window = Window.partitionBy("title").orderBy("burst_start")
    change = round_for_comparison(F.expr("avg_score - previous_score"))
    direction = (
        F.when(change >= min_change, "up")
        .when(change <= -min_change, "down")
        .otherwise("steady")
    )
    return (
        sums_to_means(join_bursts(partial_burst_sums(scores, gap_seconds), gap_seconds))
        .withColumn("previous_start", F.lag("burst_start").over(title_window))
        .withColumn("previous_score", F.lag("avg_score").over(title_window))
        .filter("previous_start IS NOT NULL")
        .withColumn("direction", direction)
    )


def exponentially_weighted_means(
    scores: DataFrame,
    bucket_seconds: int = 600,
    half_life_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Return the simple mean and the exponentially weighted moving average (EWMA) per title and time bucket.

    The EWMA is a ratio of two running sums whose weights double every half-life. To avoid overflow, weights are
    relative to the start of a fixed-length period (``era``), and each era's sums include the previous era's buckets.
    """
    buckets = sum_scores(
        scores, "title", period_start("record_ts", bucket_seconds).alias("bucket_start")
    )
    era_offset_seconds = F.unix_seconds("bucket_start") - F.col("era") * (
        _HALF_LIVES_PER_ERA * half_life_seconds
    )
    weight = F.pow(2.0, era_offset_seconds / half_life_seconds)
    running_window = Window.partitionBy("title", "era").orderBy("bucket_start")
    ewma = F.sum(weight * F.col("total")).over(running_window) / F.sum(
        weight * F.col("n")
    ).over(running_window)
    return sums_to_means(
        buckets.withColumn(
            "own_era",
            period_number("bucket_start", _HALF_LIVES_PER_ERA * half_life_seconds),
        )
        .withColumn("era", F.expr("explode(array(own_era, own_era + 1))"))
        .withColumn("smoothed_score", ewma)
        .filter("era = own_era")
        .drop("era", "own_era")
    )


def flag_negative_transitions(
    means: DataFrame,
    windowing: Windowing = Windowing(),
    min_records: int = 5,
    threshold: float = 0.3,
) -> DataFrame:
    """Add ``is_alert`` to window means: true if a window is negative and the title's window one slide earlier is not."""
    is_negative = (F.col("n") >= min_records) & (
        round_for_comparison("avg_score") < threshold
    )
    title_window = Window.partitionBy("title").orderBy("window_end")
    previous_negative_end = F.lag(F.when(is_negative, F.col("window_end"))).over(
        title_window
    )
    was_negative = previous_negative_end.eqNullSafe(
        add_seconds("window_end", -windowing.slide)
    )
    return means.withColumn("is_alert", is_negative & ~was_negative)
