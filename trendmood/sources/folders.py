"""Atomic directory writes on any file system that Spark can write to.

Output is written to a hidden staging directory and then renamed, which requires the same atomic rename as Spark's own
streaming checkpoints. Nothing is overwritten in place, so readers never see partial output.
"""

import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def list_partition_values(spark: SparkSession, path: str, name: str) -> list[str]:
    """Return the values of the ``name=value`` partition directories directly under ``path``."""
    children = (child.partition("=") for child in list_subfolders(spark, path))
    return [value for prefix, _, value in children if prefix == name]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to ``folder`` if the block succeeds."""
    staging_path = f"{folder.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    yield staging_path
    file_system, target = _resolve_hadoop_path(spark, folder)
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, staging_path)[1], target
    ):
        raise OSError(f"Could not publish {folder}; is another job writing there?")


def last_batch(spark: SparkSession, path: str) -> int:
    """Return the highest batch id that :func:`append_batch` has written under ``path``, or -1 if there is none."""
    return max(map(int, list_partition_values(spark, path, "batch")), default=-1)


def has_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    return exists(spark, f"{path}/batch={batch_id}")


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append ``rows`` to a Parquet table under ``batch=<batch_id>``, writing one file per DataFrame partition.

    The write is idempotent: a batch that already exists is skipped.
    """
    if not has_batch(rows.sparkSession, path, batch_id):
        with staged(rows.sparkSession, f"{path}/batch={batch_id}") as staging_path:
            rows.write.option("maxRecordsPerFile", 0).parquet(staging_path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def read_folders(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Recursively read all Parquet files under ``paths``."""
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's Parquet output table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )


class Versions:
    """A dataset stored as full snapshots in ``version=<n>`` directories. The highest version is current.

    If ``keep`` is set, only that many of the latest versions written by this instance are retained. Versions from
    earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.spark = spark
        self.path = path
        self.keep = keep
        self._written: deque[str] = deque()

    def latest(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        return max(
            map(int, list_partition_values(self.spark, self.path, "version")),
            default=-1,
        )

    def folder(self, version: int | None = None) -> str:
        """Return the directory of ``version``, which defaults to the latest."""
        version = self.latest() if version is None else version
        if version < 0:
            raise FileNotFoundError(f"Nothing has been saved in {self.path}")
        return f"{self.path}/version={version}"

    @contextmanager
    def new(self, version: int | None = None) -> Iterator[str]:
        """Yield a staging path, and commit it as ``version`` (by default the next) if the block succeeds."""
        folder = self.folder(self.latest() + 1 if version is None else version)
        with staged(self.spark, folder) as staging_path:
            yield staging_path
        self._written.append(folder)
        while self.keep and len(self._written) > self.keep:
            remove_owned_folder(self.spark, self._written.popleft())

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` to Parquet as the new current version."""
        with self.new(version) as folder:
            rows.write.parquet(folder)

    def read(self, schema: str) -> DataFrame:
        """Read the latest version of a dataset written by :meth:`replace`."""
        return self.spark.read.schema(schema).parquet(self.folder())
