"""Tests for trie-based URL filtering. All URLs are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import LOW_LIMIT_CONF, assert_same_rows, settings
from tests.llm.samples import CONFLICTING_COLUMNS, table, add_conflicting_columns
from trendmood.llm.queries import URL_RULES
from trendmood.llm.url_filter import (
    ALLOW,
    BLOCK,
    build_trie,
    classify_urls,
    longest_match,
)

URL_VERDICT_CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("example.net/en/", "", "", None, ALLOW),
    (
        "HTTP://WWW.Example.NET/en/Page?a=/b#c",
        "www.example.net",
        "/en/Page",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    (
        "http://É.example.com/de/\nx?u=http://a.org/fr/",
        "É.example.com",
        "/de/\nx",
        "example.com/de/",
        BLOCK,
    ),
    ("http://a.org/fr/", "a.org", "/fr/", "org/fr/", ALLOW),
    ("http://net.example/", "net.example", "/", None, ALLOW),
    ("http://a.net?x=/", "a.net", "", None, BLOCK),
    ("http://user@a.net.:8080/x", "user@a.net.:8080", "/x", None, BLOCK),
    (
        "://" + "a." * 50_000 + "net" + "/b" * 50_000,
        "a." * 50_000 + "net",
        "/b" * 50_000,
        "net/",
        BLOCK,
    ),
]
host_strategy = st.lists(
    st.sampled_from(["a", "b", "ab", ""]), min_size=1, max_size=3
).map(".".join)
path_strategy = st.lists(st.sampled_from(["/", "/a", "/ab", "/b"]), max_size=3).map(
    "".join
)


def test_classifies_edge_case_and_duplicate_urls(spark):
    pages = add_conflicting_columns(
        table(spark, [row[:1] for row in URL_VERDICT_CASES * 2], "url string"),
        "host",
        "rule",
        "VERDICT",
    )
    classified = classify_urls(pages, URL_RULES)
    assert classified.columns == [
        "url",
        *CONFLICTING_COLUMNS,
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_same_rows(
        classified.select("url", "host", "path", "rule", "verdict"),
        URL_VERDICT_CASES * 2,
    )


@given(
    st.lists(
        st.tuples(st.sampled_from([ALLOW, BLOCK]), host_strategy, path_strategy),
        max_size=30,
    ),
    host_strategy,
    path_strategy,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    trie = build_trie((verdict, domain + prefix) for verdict, domain, prefix in rules)
    assert longest_match(trie, host, path) == (
        max(matching_rules)[2:] if matching_rules else None
    )


def test_rejects_rules_exceeding_broadcast_limit(spark):
    with settings(spark, LOW_LIMIT_CONF), pytest.raises(ValueError, match="too large"):
        classify_urls(table(spark, [], "url string"), URL_RULES * 10)
