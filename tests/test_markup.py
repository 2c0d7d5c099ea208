"""Tests for parsing individual pages. The malformed HTML here is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import pages as exact
from tests.brute_force.tables import Tables
from tests.odd_tables import (
    make_board_page,
    make_card,
    make_board_entry,
    make_search_page,
)
from trendmood.functions.markup import board_entries, post_cards


@pytest.mark.parametrize(
    "cell, expected",
    [
        (
            '<a href="/a?x=1&copy=2&amp;y">A&amp;B</a><span> 5</span>',
            ("A&B", " 5", "/a?x=1&copy=2&y"),
        ),
        ("<A HREF=/a/>A</A><SPAN></SPAN>", ("A", None, "/a/")),
        ("<a title='a>b'><b>no</b>yes</a><span><i>7</i></span>", ("yes", None, None)),
        ("<a>1 < 2</b></a><div><span>5</span></div>", ("1 < 2", None, None)),
        ("<!-- <a>no</a> --><script>'<a>no</a>'</script><a/>no", (None, None, None)),
        ("<a>unclosed<span>5", ("unclosed", None, None)),
    ],
)
def test_parses_board_cell(cell, expected):
    assert board_entries(make_board_page(cell)) == [expected]


@pytest.mark.parametrize(
    "left_open",
    ["", "<b>", "<strong>", "<font><div>", "<table><tr><td>x<td><a>inner</table>"],
)
def test_parses_cells_and_rows_without_end_tags(left_open):
    html = f"<p id='pl_top_realtimehot'><table><tbody><tr><td>1{left_open}<td><a>A</a>{left_open}"
    html += "<tr><td>2<td><a>B</a></table>"
    assert [title for title, _, _ in board_entries(html)] == ["A", "B"]


def test_distinguishes_missing_from_empty_container():
    assert (board_entries("<p>log in"), board_entries(make_board_page())) == (None, [])
    assert (post_cards("<p>log in"), post_cards(make_search_page())) == (None, [])


def test_cards_distinguish_missing_from_empty_full_text():
    cards = [
        make_card("a"),
        make_card("a", ""),
        make_card(None, "go<b>od</b><br>&amp;"),
    ]
    assert post_cards(make_search_page(*cards)) == [
        ("a", None),
        ("a", ""),
        (None, "good&"),
    ]


@pytest.mark.parametrize(
    "read, html",
    [
        (board_entries, make_board_page(make_board_entry("A"), make_board_entry("B"))),
        (post_cards, make_search_page(make_card("a"), make_card("b"))),
    ],
)
def test_truncated_page_returns_items_before_truncation(read, html):
    all_items = read(html)
    for length in range(len(html)):
        complete_items = (read(html[:length]) or [])[:-1]
        assert complete_items == all_items[: len(complete_items)]


def test_deep_nesting():
    assert post_cards(make_search_page(make_card("<b>" * 50_000 + "deep"))) == [
        ("deep", None)
    ]


def test_oversized_numeric_character_reference_is_not_decoded():
    entity = f"&#{'9' * 5000};"
    assert post_cards(make_search_page(make_card(entity))) == [(entity, None)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    noise=st.lists(
        st.sampled_from(
            [*"<>/='\" &#;!?-aİ\x00", "<a", "</", "<!--", "<script", "</div>", "<td>"]
        )
    )
)
def test_parsers_tolerate_arbitrary_markup(noise):
    assert post_cards(make_search_page(make_card("first"), make_card("".join(noise))))[
        0
    ] == ("first", None)
    assert (
        board_entries(make_board_page(make_board_entry("first"), "".join(noise)))[0][0]
        == "first"
    )


def test_parsers_match_standard_parser_on_sample_pages(sample_dir):
    for page in Tables(sample_dir)["board_pages"]:
        assert board_entries(page.html or "") == exact.entries(page.html)
    for page in Tables(sample_dir)["search_pages"]:
        cards = post_cards(page.html or "") or []
        texts = [
            (
                None
                if preview is None
                else (preview if full_text is None else full_text).strip()
            )
            for preview, full_text in cards
        ]
        assert texts == [text for _, _, text in exact.cards(page.html) or []]
