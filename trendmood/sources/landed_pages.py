"""A single landing table for board and search pages, so that a stream receives all pages of a snapshot together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood.sources import folders


def combine_pages(board_pages: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Union board and search pages into the ``landed_pages`` schema. Accepts batch or streaming DataFrames."""
    boards = board_pages.withColumn("page_kind", F.lit("board"))
    return boards.unionByName(
        search_pages.withColumn("page_kind", F.lit("search")), allowMissingColumns=True
    )


def land_pages(
    board_pages: DataFrame, search_pages: DataFrame, path: str, batch_id: int
) -> None:
    """Atomically write the pages of completed snapshots to a landing directory. Idempotent per ``batch_id``.

    All pages of a snapshot go to the same file, so a stream can read any number of files per micro-batch.
    """
    folders.append_batch(
        combine_pages(board_pages, search_pages).repartition("snapshot_id"),
        path,
        batch_id,
    )
