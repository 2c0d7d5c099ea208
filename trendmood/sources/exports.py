"""CSV exports of the current result, for charts and spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from trendmood.sources.folders import Versions

# Use standard CSV quoting, preserve titles verbatim, and format timestamps in UTC.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def export_versions(spark: SparkSession, output_dir: str) -> Versions:
    """Return the versioned exports under ``output_dir``. A few older versions are retained for in-flight reads."""
    return Versions(spark, f"{output_dir}/export", keep=3)


def export_snapshot(
    result: DataFrame, exports: Versions, version: int | None = None
) -> None:
    """Atomically replace the export with ``result``, so that readers never see a partial write."""
    with exports.new(version) as folder:
        result.write.options(**_CSV_OPTIONS, quoteAll=True).csv(folder)


def read_snapshot(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read the current export under ``output_dir``."""
    snapshot = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(export_versions(spark, output_dir).folder())
    )
    # The CSV reader parses an empty title as null.
    return snapshot.fillna("", "title")
