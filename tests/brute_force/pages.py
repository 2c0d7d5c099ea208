import re
from collections import namedtuple
from functools import cache
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.brute_force import feed
from tests.brute_force.model import score
from tests.brute_force.tables import (
    MICROS_PER_SECOND,
    group_by,
    mean,
    to_utc_datetime,
    format_utc,
)

Topic = namedtuple("Topic", "snapshot_id entry_pos organic_rank title heat url")


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("root")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in reversed(attrs)}
        )
        if tag not in ("br", "img", "input", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        del self.path[max(depths, default=len(self.path)) :]

    def handle_comment(self, data):
        SubElement(self.path[-1], "comment")

    def handle_data(self, data):
        parent = self.path[-1]
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + data
        elif parent.tag not in ("script", "style"):
            parent.text = (parent.text or "") + data


def _parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def _first_direct_text(elements):
    return next(
        (
            text
            for e in elements
            for text in (e.text, *(child.tail for child in e))
            if text
        ),
        None,
    )


def _find_all_by_class(parent, tag, name):
    return (
        []
        if parent is None
        else [
            e
            for e in parent.iterfind(f".//{tag}")
            if name in e.get("class", "").split()
        ]
    )


def _find_by_class_path(parent, *class_names):
    for name in class_names:
        parent = next(iter(_find_all_by_class(parent, "div", name)), None)
    return parent


@cache
def entries(html):
    """Parse a board page into ``(title, heat, href)`` per entry, or return None if the container is missing."""
    boards = _parse_html(html).findall(".//*[@id='pl_top_realtimehot']")
    cells = [cell for board in boards for cell in board.findall("table/tbody/tr/td[2]")]
    hrefs = [
        next((link.get("href") for link in cell.findall("a[@href]")), None)
        for cell in cells
    ]
    parsed_entries = [
        (
            _first_direct_text(c.findall("a")),
            _first_direct_text(c.findall("span")),
            href,
        )
        for c, href in zip(cells, hrefs)
    ]
    return parsed_entries if boards else None


@cache
def cards(html):
    """Parse a search page into ``(is_valid, is_full, text)`` per card, or return None if the container is missing."""
    container = _find_by_class_path(_parse_html(html), "m-main", "m-wrap", "m-con-l")
    parsed_cards = []
    for card in _find_all_by_class(container, "div", "card-wrap"):
        if card.get("action-type") == "feed_list_item":
            paragraphs = reversed(
                _find_all_by_class(
                    _find_by_class_path(card, "card", "card-feed", "content"),
                    "p",
                    "txt",
                )
            )
            texts = {
                paragraph.get("node-type"): "".join(paragraph.itertext()).strip()
                for paragraph in paragraphs
            }
            preview = texts.get("feed_list_content")
            full_text = texts.get("feed_list_content_full")
            fields = (
                (True, False, preview) if full_text is None else (True, True, full_text)
            )
            parsed_cards.append((False, None, None) if preview is None else fields)
    return None if container is None else parsed_cards


def extract_hot_topics(t):
    return [
        (p.snapshot_id, pos, *entry)
        for p in t["board_pages"]
        for pos, entry in enumerate(entries(p.html) or [])
    ]


def extract_posts(t):
    return [
        (p.page_id, pos, *card)
        for p in t["search_pages"]
        for pos, card in enumerate(cards(p.html) or [])
    ]


@cache
def rank_organic(t):
    organic_rows = [
        row
        for row in extract_hot_topics(t)
        if row[2] is not None and row[3] is not None
    ]
    return [
        Topic(
            snapshot_id,
            pos,
            rank,
            title,
            heat,
            f"https://s.board.example/find?q=%23{title}%23&Refer=top",
        )
        for board in group_by(organic_rows, lambda row: row[0]).values()
        for rank, (snapshot_id, pos, title, heat, _) in enumerate(board, start=1)
    ]


def rank_by_position(t):
    return [
        (*topic[:2], topic.title, topic.heat)
        for topic in rank_organic(t)
        if topic.entry_pos
    ]


@cache
def _group_fetches(t):
    sorted_pages = sorted(
        t["search_pages"], key=lambda page: (page.fetched_at, page.page_id)
    )
    return group_by(sorted_pages, lambda page: (page.snapshot_id, page.url))


def _get_topic_fetches(t, topic):
    return _group_fetches(t)[topic.snapshot_id, topic.url]


def _iter_valid_posts(t):
    for topic in rank_organic(t):
        for page in _get_topic_fetches(t, topic)[-1:]:
            for pos, (is_valid, _, text) in enumerate(cards(page.html) or []):
                if is_valid:
                    yield topic, page, pos, text


def topic_posts(t):
    for topic, page, pos, text in _iter_valid_posts(t):
        yield *topic[
            :2
        ], pos, topic.organic_rank, topic.title, page.page_id, page.fetched_at, text


def publish_post_scores(t):
    for topic, page, pos, text in _iter_valid_posts(t):
        yield *topic[:2], pos, '"ff"', page.fetched_at, topic.title, format_utc(
            page.fetched_at
        ), score(t, text)


def pages_to_leaderboards(t):
    messages = [
        feed.Score(0, page.fetched_at, 0, topic.title, score(t, text))
        for topic, page, _, text in _iter_valid_posts(t)
    ]
    return feed.leaderboards(
        [message for message in messages if message.score is not None]
    )


def board_post_scores(t):
    for topic, page, pos, text in _iter_valid_posts(t):
        if topic.entry_pos:
            yield *topic[:2], pos, topic.title, topic.heat, format_utc(
                page.fetched_at
            ), score(t, text)


def _compute_topic_means(t):
    groups = group_by(
        board_post_scores(t), lambda row: (*row[:2], *row[3:5]), lambda row: row[6]
    )
    return [(*key, len(scores), mean(scores)) for key, scores in groups.items()]


def board_topic_sentiment(t):
    return [(*row[:3], *row[4:]) for row in _compute_topic_means(t)]


def heat_weighted_mood(t):
    for snapshot_id, rows in group_by(
        _compute_topic_means(t), lambda row: row[0]
    ).items():
        heat_digits = [re.findall("[0-9]+", f"0 {row[3]}")[-1] for row in rows]
        weights = [int(digits) if len(digits) <= 12 else 0 for digits in heat_digits]
        unweighted_mean = mean(row[5] for row in rows)
        is_defined = sum(weights) and unweighted_mean is not None
        weighted_mean = (
            sum(w * row[5] for w, row in zip(weights, rows)) / sum(weights)
            if is_defined
            else None
        )
        yield snapshot_id, len(rows), sum(weights), unweighted_mean, weighted_mean


def page_parse_health(t):
    page_types = (
        ("board", entries, lambda entry: entry[0] is None and entry[1] is not None),
        ("search", cards, lambda card: not card[0]),
    )
    for page_type, parse, is_malformed in page_types:

        def get_day_and_status(page):
            items = parse(page.html)
            failure_reason = (
                "no_body"
                if page.html is None
                else "no_container" if items is None else "empty"
            )
            return to_utc_datetime(page.fetched_at).date(), (
                "ok" if items else failure_reason
            )

        for (day, status), pages in group_by(
            t[f"{page_type}_pages"], get_day_and_status
        ).items():
            items = [item for page in pages for item in parse(page.html) or []]
            yield day, page_type, status, len(pages), len(items), sum(
                map(is_malformed, items)
            )


def topic_fetch_coverage(t):
    topics, pages = (
        group_by(rows, lambda row: row.snapshot_id)
        for rows in (rank_organic(t), t["search_pages"])
    )
    topics_with_posts = {topic for topic, *_ in _iter_valid_posts(t)}
    for snapshot_id in {
        page.snapshot_id for page in t["board_pages"] + t["search_pages"]
    }:
        snapshot_topics = topics[snapshot_id]
        fetch_counts, urls = [
            len(_get_topic_fetches(t, topic)) for topic in snapshot_topics
        ], {topic.url for topic in snapshot_topics}
        n_refetched = sum(n > 1 for n in fetch_counts)
        n_unmatched = sum(p.url not in urls for p in pages[snapshot_id])
        yield snapshot_id, len(snapshot_topics), fetch_counts.count(
            0
        ), n_refetched, len(
            topics_with_posts.intersection(snapshot_topics)
        ), n_unmatched


def stream_match_pages(t):
    board_fetch_times = {page.snapshot_id: page.fetched_at for page in t["board_pages"]}
    for topic in rank_organic(t):
        page_delays = [
            (page.page_id, page.fetched_at - board_fetch_times[topic.snapshot_id])
            for page in _get_topic_fetches(t, topic)
        ]
        yield *topic[:2], topic.title, *next(
            (
                entry
                for entry in page_delays
                if 0 <= entry[1] <= 600 * MICROS_PER_SECOND
            ),
            (None, None),
        )


def _get_board_ranks(t):
    """Return ``(page, {title: minimum rank})`` for each board snapshot that has topics, ordered by fetch time."""
    topics = group_by(rank_organic(t), lambda topic: topic.snapshot_id)
    pages = sorted(
        t["board_pages"], key=lambda page: (page.fetched_at, page.snapshot_id)
    )
    ranks = [
        {
            topic.title: topic.organic_rank
            for topic in reversed(topics[page.snapshot_id])
        }
        for page in pages
    ]
    return [board for board in zip(pages, ranks) if board[1]]


def board_rank_changes(t):
    for boards in group_by(
        _get_board_ranks(t), lambda board: board[0].crawler_id
    ).values():
        for (_, prev_ranks), (page, ranks) in zip([(None, {}), *boards], boards):
            for title in {*prev_ranks, *ranks}:
                rank = ranks.get(title)
                prev_rank = prev_ranks.get(title)
                if rank and prev_rank:
                    movement = (
                        "up"
                        if rank < prev_rank
                        else "down" if rank > prev_rank else "same"
                    )
                else:
                    movement = "new" if rank else "dropped"
                yield page.snapshot_id, title, rank, prev_rank, movement


def topic_board_stays(t):
    for crawler_id, boards in group_by(
        _get_board_ranks(t), lambda board: board[0].crawler_id
    ).items():
        for title in {title for _, ranks in boards for title in ranks}:
            for match in re.finditer(
                "x+", "".join("x" if title in ranks else " " for _, ranks in boards)
            ):
                streak = boards[match.start() : match.end()]
                first_page = streak[0][0]
                last_page = streak[-1][0]
                best_rank = min(ranks[title] for _, ranks in streak)
                is_open = match.end() == len(boards)
                yield crawler_id, title, first_page.snapshot_id, first_page.fetched_at, last_page.fetched_at, len(
                    streak
                ), best_rank, is_open


def sentiment_by_board_rank(t):
    listings = [
        (title, page.fetched_at, rank)
        for page, ranks in reversed(_get_board_ranks(t))
        for title, rank in ranks.items()
    ]
    rank_history_desc = group_by(listings, lambda listing: listing[0])

    def get_asof_rank(row):
        return next(
            (
                rank
                for _, fetched_at, rank in rank_history_desc[row.title]
                if 0 <= row.record_ts - fetched_at <= 3600 * MICROS_PER_SECOND
            ),
            0,
        )

    for rank, rows in group_by(feed.scores(t), get_asof_rank).items():
        yield rank, len(rows), len({row.title for row in rows}), mean(
            row.score for row in rows
        )
