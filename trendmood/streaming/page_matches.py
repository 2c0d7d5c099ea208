"""Stream-stream join of board pages and search pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendmood.operators.pages import parse_boards, ranked_topics
from trendmood.sources.upsert_table import UpsertTable
from trendmood.streaming.batches import StreamJob

_SCHEMA = "snapshot_id bigint, entry_pos int, title string, page_id bigint, wait_micros bigint"
_TOPIC_KEY_COLUMNS = ["snapshot_id", "entry_pos", "title"]

# Salt the join key to reduce skew when a URL is fetched many times in one snapshot.
_NUM_SALT_BUCKETS = 4


def _get_earliest_matches(candidates: DataFrame) -> DataFrame:
    earliest = F.expr(
        "min(struct(wait_micros, page_id)) FILTER (WHERE page_id IS NOT NULL) AS first"
    )
    return (
        candidates.groupBy(_TOPIC_KEY_COLUMNS)
        .agg(earliest)
        .select(*_TOPIC_KEY_COLUMNS, "first.page_id", "first.wait_micros")
    )


def _get_match_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/page_matches", _SCHEMA, _get_earliest_matches)


def start_page_matches(
    board_pages: DataFrame,
    search_pages: DataFrame,
    output: str,
    max_wait_seconds: int = 600,
    watermark_seconds: int = 60,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Match each ranked topic to its earliest search page fetched within ``max_wait_seconds`` after its board.

    Each stream may be out of ``fetched_at`` order by at most ``watermark_seconds``, but either may run ahead: join
    state is evicted only once both watermarks have passed it. An outer join would delay the latest boards' unmatched
    topics, so every topic is also written immediately with a null page and updated when a match arrives.
    """
    table = _get_match_table(board_pages.sparkSession, output)
    delay = f"{watermark_seconds} seconds"
    topics = ranked_topics(parse_boards(board_pages)).select(
        *_TOPIC_KEY_COLUMNS, "url", "fetched_at"
    )
    salted_topics = topics.withColumn(
        "salt", F.explode(F.lit(list(range(_NUM_SALT_BUCKETS))))
    ).withWatermark("fetched_at", delay)
    salted_pages = search_pages.selectExpr(
        "page_id",
        "snapshot_id AS page_snapshot_id",
        "url AS page_url",
        f"pmod(hash(page_id), {_NUM_SALT_BUCKETS}) AS page_salt",
        "fetched_at AS page_at",
    ).withWatermark("page_at", delay)
    join_condition = F.expr(
        f"""snapshot_id = page_snapshot_id AND url = page_url AND salt = page_salt
            AND page_at >= fetched_at AND page_at <= fetched_at + INTERVAL {max_wait_seconds} SECONDS"""
    )
    candidates = salted_topics.join(salted_pages, join_condition).selectExpr(
        *_TOPIC_KEY_COLUMNS,
        "page_id",
        "unix_micros(page_at) - unix_micros(fetched_at) AS wait_micros",
    )
    updates = candidates.unionByName(
        topics.select(_TOPIC_KEY_COLUMNS), allowMissingColumns=True
    )
    return StreamJob("page-matches", output, every_seconds).upsert(
        updates, table, lambda df, _: _get_earliest_matches(df)
    )


def read_page_matches(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per ranked topic so far. ``page_id`` and ``wait_micros`` are null if no page matched in time."""
    return _get_match_table(spark, output).read()
