"""Tables partitioned by UTC day, so that jobs read and write only the partitions they need."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendmood.functions.clock import utc_day
from trendmood.sources import folders


def write_day_partitions(df: DataFrame, path: str, instant: str) -> None:
    """Write a ``day=`` partition per UTC day of the timestamp column ``instant``, sorted by time for data skipping."""
    partitioned_df = df.withColumn("day", utc_day(instant)).hint("rebalance", "day")
    partitioned_df.sortWithinPartitions("day", instant).write.parquet(
        path, partitionBy="day"
    )


def list_day_partitions(spark: SparkSession, path: str) -> dict[date, str]:
    return {
        date.fromisoformat(day): f"{path}/day={day}"
        for day in folders.list_partition_values(spark, path, "day")
    }


def collect_distinct_days(df: DataFrame, instant: str) -> set[date]:
    """Collect the distinct UTC days of the column ``instant``. At one row per day, the result fits on the driver."""
    return {row[0] for row in df.select(utc_day(instant)).distinct().collect()}


class DayTable:
    """A single-writer table that is updated by replacing entire day partitions.

    Each load commits all its partitions atomically as a ``load=`` folder. Reads use the latest load for each day.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, instant: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.instant = instant
        self._written: set[str] = set()

    def last_load(self) -> int:
        return max(
            map(int, folders.list_partition_values(self.spark, self.path, "load")),
            default=-1,
        )

    def days(self) -> set[date]:
        return set(dict(_list_day_loads(self.spark, self.path)))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        current_partitions = dict(_list_day_loads(self.spark, self.path))
        selected_folders = [
            folder
            for day, folder in current_partitions.items()
            if days is None or day in days
        ]
        return folders.read_folders(self.spark, selected_folders, self.schema)

    def replace_days(self, df: DataFrame, load_id: int | None = None) -> None:
        """Replace the day partitions present in ``df``. Superseded ones are deleted only if this instance wrote them."""
        folder = (
            f"{self.path}/load={self.last_load() + 1 if load_id is None else load_id}"
        )
        with folders.staged(self.spark, folder) as staging:
            write_day_partitions(df, staging, self.instant)
        for superseded_folder in self._written.intersection(
            list_superseded_partitions(self.spark, self.path)
        ):
            folders.remove_owned_folder(self.spark, superseded_folder)
        self._written.update(list_day_partitions(self.spark, folder).values())


def list_superseded_partitions(spark: SparkSession, path: str) -> list[str]:
    """List the partition folders of the :class:`DayTable` at ``path`` that a later load has superseded."""
    loads = _list_day_loads(spark, path)
    current_partitions = dict(loads)
    return [folder for day, folder in loads if folder != current_partitions[day]]


def _list_day_loads(spark: SparkSession, path: str) -> list[tuple[date, str]]:
    load_ids = sorted(map(int, folders.list_partition_values(spark, path, "load")))
    return [
        entry
        for load_id in load_ids
        for entry in list_day_partitions(spark, f"{path}/load={load_id}").items()
    ]
