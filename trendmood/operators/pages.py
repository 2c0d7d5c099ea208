"""Parse stored board and search pages into ranked topics and their posts.

HTML is parsed and dropped in the task that reads it, so it is never shuffled. Downstream operators work on the
parsed pages: one row per page, with its items in an array.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.functions import markup
from trendmood.functions.clock import utc_day
from trendmood.functions.text import strip
from trendmood.operators.columns import with_column_once
from trendmood.operators.ordered import top_k_per_group
from trendmood.sources.quarantine import as_rejects
from trendmood.workspace import materialize

# An entry without heat is an ad. One with heat but no title is malformed.
_IS_TOPIC = "item.heat IS NOT NULL AND item.title IS NOT NULL"
_IS_MALFORMED_ENTRY = "item.heat IS NOT NULL AND item.title IS NULL"


def _extract_page_items(
    html: Column, parse_items: Callable[[str], list | None], fields: list[str]
) -> Column:
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: string' for name in fields)}>>")
    def page_items(bodies: pa.Array) -> pa.Array:
        # Decode one page at a time, since a Python string can take up to four times the stored size.
        return pa.array(
            [parse_items(body.as_py()) if body.is_valid else None for body in bodies],
            arrow_type,
        )

    return page_items(html)


def _extract_entries(html: Column) -> Column:
    return _extract_page_items(html, markup.board_entries, ["title", "heat", "href"])


def _extract_cards(html: Column) -> Column:
    return F.transform(
        _extract_page_items(html, markup.post_cards, ["preview", "full_text"]),
        prefer_full_text,
    )


def prefer_full_text(card: Column) -> Column:
    """Return a card's ``is_full`` flag and stripped ``text``, or null if it has no preview.

    The full text takes precedence over the preview whenever it is present, even if empty.
    """
    text = strip(F.coalesce(card.full_text, card.preview))
    return F.when(
        card.preview.isNotNull(),
        F.struct(card.full_text.isNotNull().alias("is_full"), text.alias("text")),
    )


def _replace_html(pages: DataFrame, **items: Column) -> DataFrame:
    """Replace ``html`` with ``has_body`` and a ``read`` struct containing the given items."""
    settings.limit_arrow_batches(pages.sparkSession)
    items_struct = F.struct(*(column.alias(name) for name, column in items.items()))
    return with_column_once(
        pages.withColumn("has_body", F.isnotnull("html")), "read", items_struct
    ).drop("html")


def _with_parse_outcome(
    pages: DataFrame, columns: list[str], items: str, is_malformed: str
) -> DataFrame:
    """Select ``columns`` plus ``items``, the malformed item positions in ``bad_items``, and the parse ``outcome``."""
    return pages.selectExpr(
        *columns,
        f"{items} AS items",
        f"array_compact(transform({items}, (item, pos) -> if({is_malformed}, pos, NULL))) AS bad_items",
        f"""CASE WHEN NOT has_body THEN 'no_body' WHEN {items} IS NULL THEN 'no_container'
                 WHEN size({items}) = 0 THEN 'empty' ELSE 'ok' END AS outcome""",
    )


def _as_boards(pages: DataFrame) -> DataFrame:
    return _with_parse_outcome(
        pages,
        ["snapshot_id", "crawler_id", "fetched_at"],
        "read.entries",
        _IS_MALFORMED_ENTRY,
    )


def _as_searches(pages: DataFrame) -> DataFrame:
    return _with_parse_outcome(
        pages,
        ["page_id", "snapshot_id", "fetched_at", "url"],
        "read.cards",
        "item IS NULL",
    )


def parse_boards(board_pages: DataFrame) -> DataFrame:
    """Parse board pages. Each item is an entry with unstripped, nullable ``title, heat, href`` fields."""
    return _as_boards(
        _replace_html(board_pages, entries=_extract_entries(board_pages.html))
    )


def parse_searches(search_pages: DataFrame) -> DataFrame:
    """Parse search pages. Each item is a card with ``is_full, text``, or null if the card has no preview."""
    return _as_searches(
        _replace_html(search_pages, cards=_extract_cards(search_pages.html))
    )


def parse_landed_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``landed_pages`` rows into boards and search pages, materialized in a single pass over the HTML."""
    is_board = F.col("page_kind") == "board"
    entries = _extract_entries(F.when(is_board, pages.html))
    cards = _extract_cards(F.when(~is_board, pages.html))
    parsed = materialize(_replace_html(pages, entries=entries, cards=cards))
    return _as_boards(parsed.filter(is_board)), _as_searches(parsed.filter(~is_board))


def board_entries(boards: DataFrame) -> DataFrame:
    """Explode parsed boards into one row per entry, including ads, with a 0-based ``entry_pos``."""
    return boards.selectExpr(
        "snapshot_id", "posexplode(items) AS (entry_pos, item)"
    ).select("snapshot_id", "entry_pos", "item.*")


def post_cards(searches: DataFrame) -> DataFrame:
    """Explode parsed search pages into one row per card, with a 0-based ``post_pos``."""
    return searches.selectExpr(
        "page_id", "posexplode(items) AS (post_pos, item)"
    ).selectExpr("page_id", "post_pos", "item IS NOT NULL AS is_valid", "item.*")


def with_organic_topics(boards: DataFrame) -> DataFrame:
    """Add ``topics``: a board's entries with their ``entry_pos``, excluding ads and untitled entries."""
    topic = "named_struct('entry_pos', pos, 'title', item.title, 'heat', item.heat)"
    return boards.withColumn(
        "topics",
        F.expr(
            f"array_compact(transform(items, (item, pos) -> if({_IS_TOPIC}, {topic}, NULL)))"
        ),
    )


def drop_pinned(df: DataFrame) -> DataFrame:
    """Drop rows for a board's first entry, which the site pins regardless of its heat."""
    return df.filter("entry_pos > 0")


def topic_search_url(topics: DataFrame) -> DataFrame:
    """Add the search page ``url`` for each ``title``. The title is neither stripped nor escaped."""
    prefix, _, suffix = settings.search_url(topics.sparkSession).partition("{title}")
    return topics.withColumn("url", F.concat(F.lit(prefix), "title", F.lit(suffix)))


def ranked_topics(boards: DataFrame) -> DataFrame:
    """Return one row per topic in the parsed boards, with a consecutive ``organic_rank`` and its search ``url``.

    The rank is the topic's position in the board's array, so no window or shuffle is needed.
    """
    return (
        with_organic_topics(boards)
        .selectExpr("*", "posexplode(topics) AS (place, topic)")
        .selectExpr(
            "snapshot_id",
            "crawler_id",
            "fetched_at",
            "topic.*",
            "place + 1 AS organic_rank",
        )
        .transform(topic_search_url)
    )


def posts_by_topic(boards: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each topic to the valid cards on its latest search page in the same snapshot, keeping duplicates."""
    join_keys = ["snapshot_id", "url"]
    latest_pages = top_k_per_group(
        searches, 1, join_keys, [F.desc("fetched_at"), F.desc("page_id")]
    )
    return (
        ranked_topics(boards)
        .drop("crawler_id", "fetched_at")
        .join(
            latest_pages.select(*join_keys, "page_id", "fetched_at", "items"), join_keys
        )
        .selectExpr(
            "* EXCEPT (url, items)", "posexplode(items.text) AS (post_pos, text)"
        )
        .filter("text IS NOT NULL")
    )


def _build_rejects(
    parsed: DataFrame, source: str, id_col: str, item_reason: str
) -> DataFrame:
    invalid = parsed.filter("items IS NULL OR size(bad_items) > 0").withColumn(
        "pos", F.explode_outer("bad_items")
    )
    return as_rejects(
        invalid,
        source,
        id_col,
        F.nvl2("pos", F.lit(item_reason), "outcome"),
        item_pos="pos",
    )


def rejected_boards(boards: DataFrame) -> DataFrame:
    """Return quarantine rows for boards missing a body or container, and for entries with heat but no title."""
    return _build_rejects(boards, "board_pages", "snapshot_id", "no_title")


def rejected_searches(searches: DataFrame) -> DataFrame:
    """Return quarantine rows for search pages missing a body or container, and for cards without a preview."""
    return _build_rejects(searches, "search_pages", "page_id", "no_preview")


def searches_without_board(boards: DataFrame, searches: DataFrame) -> DataFrame:
    """Return quarantine rows for valid search pages with no matching board snapshot, whose posts have no topic."""
    unmatched = searches.filter("items IS NOT NULL").join(
        boards.select("snapshot_id"), "snapshot_id", "left_anti"
    )
    return as_rejects(unmatched, "search_pages", "page_id", "no_board")


def parse_outcomes(boards: DataFrame, searches: DataFrame) -> DataFrame:
    """Count pages, items and malformed items by UTC day, page kind and parse outcome."""

    def select_outcomes(parsed: DataFrame, page_kind: str) -> DataFrame:
        return parsed.select(
            utc_day("fetched_at").alias("utc_day"),
            F.lit(page_kind).alias("page_kind"),
            "outcome",
            F.expr("nvl(array_size(items), 0) AS n_items"),
            F.expr("nvl(array_size(bad_items), 0) AS n_bad_items"),
        )

    return (
        select_outcomes(boards, "board")
        .union(select_outcomes(searches, "search"))
        .groupBy("utc_day", "page_kind", "outcome")
        .agg(
            F.count("*").alias("n_pages"),
            *(F.sum(name).alias(name) for name in ("n_items", "n_bad_items")),
        )
    )


def fetch_coverage(boards: DataFrame, searches: DataFrame) -> DataFrame:
    """For each snapshot, count topics with no page, multiple pages or any posts, and pages with no matching topic."""
    titles = with_organic_topics(boards).select(
        "snapshot_id", F.explode_outer("topics.title").alias("title")
    )
    expected = (
        topic_search_url(titles)
        .groupBy("snapshot_id", "url")
        .agg(F.count("title").alias("topics"))
    )
    fetched = searches.groupBy("snapshot_id", "url").agg(
        F.count("*").alias("pages"),
        F.expr(
            "max_by(size(items) > size(bad_items), struct(fetched_at, page_id)) AS has_posts"
        ),
    )
    return (
        expected.join(fetched, ["snapshot_id", "url"], "full")
        .fillna(0, ["topics", "pages"])
        .groupBy("snapshot_id")
        .agg(
            F.sum("topics").alias("n_topics"),
            F.expr("sum(if(pages = 0, topics, 0)) AS n_missing"),
            F.expr("sum(if(pages > 1, topics, 0)) AS n_refetched"),
            F.expr("sum(if(has_posts, topics, 0)) AS n_with_posts"),
            F.expr("sum(if(topics = 0, pages, 0)) AS n_stray_pages"),
        )
    )
