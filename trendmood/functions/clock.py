"""UTC date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    fields = [
        F.lpad(
            F.pmod(period_number(timestamp, unit_seconds), modulus).cast("string"),
            2,
            "0",
        )
        for unit_seconds, modulus in ((SECONDS_PER_HOUR, 24), (60, 60), (1, 60))
    ]
    return F.concat(
        utc_day(timestamp).cast("string"), F.lit(" "), F.concat_ws(":", *fields)
    )
