"""The library's session settings, which can be passed to ``spark-submit`` with ``--conf``."""

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BROADCAST_BYTES = "spark.trendmood.broadcastBytes"
GROUP_ROWS = "spark.trendmood.groupRows"
SEARCH_URL = "spark.trendmood.searchUrl"
STRICT = "spark.trendmood.strict"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a lexicon, model or other lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task sorts or holds in memory."""
    return int(spark.conf.get(GROUP_ROWS, "1000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. With pages or documents, each task would hold several copies of a 64 MB batch
    off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def search_url(spark: SparkSession) -> str:
    """Return the URL template that crawlers use to fetch a topic's posts, where ``{title}`` is the raw title."""
    return spark.conf.get(
        SEARCH_URL, "https://s.board.example/find?q=%23{title}%23&Refer=top"
    )


def is_strict(spark: SparkSession) -> bool:
    """Return whether invalid input fails the job instead of being quarantined."""
    return spark.conf.get(STRICT, "false").lower() == "true"
