"""URL allowlist and blocklist filtering using a trie of reversed host labels and path segments."""

import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.llm.frames import with_struct_fields
from trendmood.operators.skew import ENTRY_BYTES

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# A trie node maps host labels or path segments to child nodes. Neither can contain a slash, so these are safe sentinel
# keys: _PATHS links a host to its path subtrie, and _RULES holds a node's rules, keyed by their remaining path prefix.
_PATHS, _RULES = "/", "//"


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Index ``(verdict, rule)`` pairs. A rule is a host and the start of a path, as in ``example.com/de/``."""
    trie = {}
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"The verdict of {rule} must be {ALLOW} or {BLOCK}.")
        host, slash, path = rule.partition("/")
        host = host.translate(_ASCII_LOWERCASE_TABLE)
        *segments, prefix = (slash + path).split("/")
        node = trie
        for key in (*reversed(host.split(".")), _PATHS, *segments, _RULES):
            node = node.setdefault(key, {})
        if verdict == BLOCK or prefix not in node:
            node[prefix] = (len(rule), len(host), host + slash + path, verdict)
    return trie


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the longest matching rule and its verdict, or None. Ties go to the rule with the longer host."""
    segments = path.split("/")
    matches = (
        entry
        for host_node in _walk_trie(trie, reversed(host.split(".")))
        if _PATHS in host_node
        for path_node, next_segment in zip(
            _walk_trie(host_node[_PATHS], segments), segments
        )
        if _RULES in path_node
        for entry in _match_prefix_rules(path_node[_RULES], next_segment)
    )
    best = max(matches, default=None)
    return best and best[2:]


def classify_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = ALLOW
) -> DataFrame:
    """Classify the ``url`` column, adding ``host``, ``path``, the matched ``rule`` and the ``verdict``.

    The host follows the first ``://``, with ASCII letters lowercased, and the path runs from there to the query
    or fragment. A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    rule takes precedence, and a rule listed under both verdicts is treated as a block.

    If no rule matches, ``rule`` is null and the verdict comes from the normalized URL (no user info, port or trailing
    dot, and ``/`` for an empty path), so that these variants cannot bypass a block. If that has no match either, the
    verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and path. Each input row produces one
    output row, including duplicates, and URLs may have any length. The trie is broadcast, so there is no shuffle.
    """
    spark, rules = pages.sparkSession, list(rules)
    if sum(
        ENTRY_BYTES + 2 * len(rule.encode()) for _, rule in rules
    ) > settings.broadcast_bytes(spark):
        raise ValueError(
            f"The rules are too large to copy to every executor; raise {settings.BROADCAST_BYTES}."
        )
    trie = spark.sparkContext.broadcast(build_trie(rules))

    def classify_url(host: str, path: str) -> tuple[str | None, str]:
        if match := longest_match(trie.value, host, path):
            return match
        normalized = (
            re.sub(r"\.?(:[0-9]*)?\Z", "", host.rpartition("@")[2]),
            path or "/",
        )
        match = normalized != (host, path) and longest_match(trie.value, *normalized)
        return None, match[1] if match else default

    @F.arrow_udf("rule string, verdict string")
    def classify_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        results = list(map(classify_url, hosts.to_pylist(), paths.to_pylist()))
        return pa.array(
            results, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _URL_PATTERN, 2)}
    )
    return with_struct_fields(parsed, classify_batch("host", "path"))


def _walk_trie(node: dict, keys: Iterable[str]) -> Iterator[dict]:
    """Yield ``node`` and its descendants along ``keys``, stopping at the first missing key."""
    yield node
    for key in keys:
        if (node := node.get(key)) is None:
            return
        yield node


def _match_prefix_rules(rules: dict, segment: str) -> list[tuple]:
    """Return the rules keyed by a prefix of ``segment``, scanning the rules or the prefixes, whichever are fewer."""
    if len(rules) <= len(segment):
        return [entry for prefix, entry in rules.items() if segment.startswith(prefix)]
    return [
        rules[segment[:end]]
        for end in range(len(segment) + 1)
        if segment[:end] in rules
    ]
