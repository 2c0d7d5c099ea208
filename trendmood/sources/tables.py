"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.sources.folders import Versions

_LINES_SCHEMA = "line_id bigint, raw_line string"
_FETCH_FIELDS = "fetched_at timestamp, url string, http_status int, html string"

SCHEMAS = {
    "board_pages": f"snapshot_id bigint, crawler_id bigint, {_FETCH_FIELDS}",
    "search_pages": f"page_id bigint, snapshot_id bigint, {_FETCH_FIELDS}",
    "landed_pages": f"page_kind string, page_id bigint, snapshot_id bigint, crawler_id bigint, {_FETCH_FIELDS}",
    "posts": "post_id bigint, title string, seen_at timestamp, text string",
    "train_lines": _LINES_SCHEMA,
    "test_lines": _LINES_SCHEMA,
    "stopword_lines": _LINES_SCHEMA,
    "lexicon": "word string, freq bigint",
    "score_records": (
        "record_id bigint, record_key binary, record_value binary, record_ts timestamp, arrived_at timestamp"
    ),
    "result_files": "export_id bigint, written_at timestamp, csv_text string",
    "pretrained_words": "entry_id bigint, word string, n_negative bigint, n_positive bigint",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def stream_table(
    spark: SparkSession, path: str, table: str, **options: str
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, oldest first, with the schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id, raw_line`` from UTF-8 text files, or from a Parquet table if ``path`` ends in .parquet.

    Line ids generated for text files are unique but not consecutive.
    """
    if _is_parquet(path):
        return spark.read.schema(_LINES_SCHEMA).parquet(path)
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.make_valid_utf8("value").alias("raw_line"),
    )


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word, freq`` from a versioned lexicon, a .parquet table, or the first two fields of each text line."""
    if (versions := Versions(spark, path)).latest() >= 0:
        return versions.read(SCHEMAS["lexicon"])
    if _is_parquet(path):
        return read_table(spark, path, "lexicon")
    fields = F.split(F.trim("raw_line"), r"\s+")
    return read_lines(spark, path).select(
        F.get(fields, 0).alias("word"),
        F.get(fields, 1).try_cast("bigint").alias("freq"),
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``result_files`` from a .parquet table, or as one row per CSV file with a hash of its path as the id."""
    if _is_parquet(path):
        return read_table(spark, path, "result_files")
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("export_id"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("csv_text"),
    )
