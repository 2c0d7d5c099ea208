"""Lateness metrics for out-of-order records in the score feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.functions.clock import MICROS_PER_SECOND
from trendmood.functions.scores import safe_divide
from trendmood.operators.ordered import with_preceding_max

WATERMARK_DELAYS_SECONDS = (0, 10, 30, 60, 600, 3600, 86400)


def lateness_profile(
    records: DataFrame, delays_seconds: Sequence[int] = WATERMARK_DELAYS_SECONDS
) -> DataFrame:
    """Count the records that would be dropped as late under each watermark delay.

    A record's lateness is how far its ``record_ts`` lags the maximum ``record_ts`` that arrived strictly before it.
    """
    # Records with the same arrival time are ordered by ascending event time, so they cannot make each other late.
    counts = records.groupBy("arrived_at", "record_ts").count()
    with_max_ts = with_preceding_max(
        counts, "newest", F.col("record_ts"), ["arrived_at", "record_ts"]
    )
    lateness = F.unix_micros("newest") - F.unix_micros("record_ts")
    late_counts = [
        F.struct(
            F.lit(delay).alias("wait_seconds"),
            F.coalesce(
                F.sum(F.when(lateness > delay * MICROS_PER_SECOND, F.col("count"))),
                F.lit(0),
            ).alias("n_late"),
        )
        for delay in delays_seconds
    ]
    return (
        with_max_ts.agg(F.array(*late_counts).alias("waits"), F.sum("count").alias("n"))
        .select(F.inline("waits"), "n")
        .select(
            "wait_seconds", "n_late", safe_divide("n_late", "n").alias("late_share")
        )
    )
