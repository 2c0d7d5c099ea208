"""Idempotent upserts on plain Parquet, for clusters without a table format that supports MERGE.

Late records update old keys in nearly every batch, so copy-on-write would rewrite most of the table every time. The
table uses merge-on-read instead: each batch writes only its own rows, and rows with the same key are merged by a
Spark aggregation at read time or during compaction.
"""

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.sources import folders
from trendmood.sources.day_table import list_day_partitions, write_day_partitions

MergeFunction = Callable[[DataFrame], DataFrame]


class _BatchPartition(NamedTuple):
    """A partition directory that holds ``n_batches`` batches, with ids from ``first`` to ``last``."""

    first: int
    last: int
    n_batches: int

    def folder(self, path: str) -> str:
        return f"{path}/batches={self.first}-{self.last}-{self.n_batches}"


def _list_partitions(spark: SparkSession, path: str) -> list[_BatchPartition]:
    return [
        _BatchPartition(*map(int, name.split("-")))
        for name in folders.list_partition_values(spark, path, "batches")
    ]


def _get_active_partitions(partitions: list[_BatchPartition]) -> list[_BatchPartition]:
    """Return the partitions that have not been superseded by compaction, oldest first."""
    active: list[_BatchPartition] = []
    for partition in sorted(partitions, key=lambda p: (p.first, -p.last)):
        if not active or partition.first > active[-1].last:
            active.append(partition)
    return active


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories of the table at ``path`` that have been compacted into others and are no longer read."""
    partitions = _list_partitions(spark, path)
    return [
        p.folder(path)
        for p in sorted(set(partitions).difference(_get_active_partitions(partitions)))
    ]


def make_latest_version_merge(
    key_columns: list[str], version_column: str
) -> MergeFunction:
    """Build a merge function that keeps the row with the highest ``version_column`` for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in key_columns))
        return (
            df.groupBy(key_columns)
            .agg(F.max_by(values, version_column).alias("newest"))
            .select(*key_columns, "newest.*")
        )

    return merge


class UpsertTable:
    """A single-writer, merge-on-read table. Batches must be applied in ascending order of batch id.

    ``merge`` reduces rows of ``schema`` to one row per key, and must be associative and commutative. Whenever
    ``fan_in`` partitions with the same batch count accumulate, they are compacted into one, so the number of
    partitions to read grows only logarithmically with the number of batches.

    If the key includes a timestamp column, pass it as ``instant`` to subpartition by UTC day and sort by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        fan_in: int = 16,
        instant: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.fan_in, self.instant = fan_in, instant
        self._written: set[_BatchPartition] = set()

    def last_batch(self) -> int:
        """Return the id of the last applied batch, or -1 if there is none."""
        return max((partition.last for partition in self._parts()), default=-1)

    def days_changed_after(self, batch_id: int) -> set[date]:
        """Return the days changed by batches after ``batch_id``. May include extra days due to compaction."""
        newer_paths = (
            partition.folder(self.path)
            for partition in self._parts()
            if partition.last > batch_id
        )
        return {
            day
            for folder in newer_paths
            for day in list_day_partitions(self.spark, folder)
        }

    def read(
        self,
        key_filter: MergeFunction | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the merged rows, optionally pruned to ``days``. ``key_filter`` is applied before the merge shuffle."""
        df = self._scan(self._parts(), days)
        return self.merge(key_filter(df) if key_filter else df)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` into the table, unless this batch has already been applied."""
        partitions = self._parts()
        if partitions and batch_id <= partitions[-1].last:
            return
        partitions.append(self._write(df, _BatchPartition(batch_id, batch_id, 1)))
        if self._is_due(partitions):
            self._combine(partitions)

    def _is_due(self, partitions: list[_BatchPartition]) -> bool:
        return (
            len(partitions) >= self.fan_in
            and partitions[-self.fan_in].n_batches <= partitions[-1].n_batches
        )

    def _combine(self, partitions: list[_BatchPartition]) -> None:
        # Delete partitions superseded by the previous compaction. The delay gives in-flight readers time to finish.
        for partition in self._written.difference(partitions):
            folders.remove_owned_folder(self.spark, partition.folder(self.path))
        self._written.intersection_update(partitions)
        while self._is_due(partitions):
            to_compact = partitions[-self.fan_in :]
            compacted = _BatchPartition(
                to_compact[0].first,
                to_compact[-1].last,
                sum(p.n_batches for p in to_compact),
            )
            partitions[-self.fan_in :] = [
                self._write(self.merge(self._scan(to_compact)), compacted)
            ]

    def _parts(self) -> list[_BatchPartition]:
        return _get_active_partitions(_list_partitions(self.spark, self.path))

    def _scan(
        self, partitions: list[_BatchPartition], days: Collection[date] | None = None
    ) -> DataFrame:
        paths = [partition.folder(self.path) for partition in partitions]
        if days is not None:
            paths = [
                folder
                for path in paths
                for day, folder in list_day_partitions(self.spark, path).items()
                if day in days
            ]
        return folders.read_folders(self.spark, paths, self.schema)

    def _write(self, df: DataFrame, partition: _BatchPartition) -> _BatchPartition:
        with folders.staged(self.spark, partition.folder(self.path)) as staging_path:
            if self.instant:
                write_day_partitions(df, staging_path, self.instant)
            else:
                df.write.parquet(staging_path)
        self._written.add(partition)
        return partition
