"""Find obsolete output from earlier runs. A job never deletes data that it did not write itself."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from trendmood.sources import folders
from trendmood.sources.day_table import list_superseded_partitions
from trendmood.sources.upsert_table import list_superseded_folders


def find_superseded_folders(spark: SparkSession, output: str) -> Iterator[str]:
    """Recursively yield the folders under ``output`` that new readers no longer need and that can be deleted."""
    versions = sorted(map(int, folders.list_partition_values(spark, output, "version")))
    yield from (f"{output}/version={version}" for version in versions[:-1])
    yield from list_superseded_folders(spark, output)
    yield from list_superseded_partitions(spark, output)
    for name in folders.list_subfolders(spark, output):
        if "=" not in name and not name.startswith("_"):
            yield from find_superseded_folders(spark, f"{output}/{name}")
