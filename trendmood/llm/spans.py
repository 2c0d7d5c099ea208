"""Find and replace all regex matches in a text using built-in Spark functions.

A span is a struct with ``start`` and ``end`` offsets in code points, the equivalent byte offsets, a ``kind``, the
matched ``value`` and its ``replacement``. Spark must scan from the start of a string to locate a code point, so texts
are sliced by byte offset. This keeps the cost close to linear regardless of the number of spans.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmood.llm.frames import let

SPANS_SCHEMA = "array<struct<start:int,end:int,byte_start:int,byte_end:int,kind:string,value:string,replacement:string>>"


def empty_spans() -> Column:
    return F.array().cast(SPANS_SCHEMA)


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return spans for the leftmost non-overlapping matches, with ``[KIND]`` as their replacement.

    ``pattern`` must not match the empty string.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                ),
                add,
            )

        def to_span(match: Column) -> Column:
            value = match["value"]
            end = match["end"]
            byte_end = match["byte_end"]
            start = end - F.length(value)
            byte_start = byte_end - F.octet_length(value)
            return F.struct(
                start,
                end,
                byte_start,
                byte_end,
                F.lit(kind),
                value,
                F.lit(f"[{kind.upper()}]"),
            )

        matches = F.arrays_zip(
            values, compute_ends(F.length), compute_ends(F.octet_length)
        )
        return F.transform(
            matches.cast("array<struct<value:string,end:int,byte_end:int>>"), to_span
        ).cast(SPANS_SCHEMA)

    def build_spans_if_matched(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(empty_spans())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_if_matched)


def text_between_spans(text: Column, spans: Column) -> Column:
    """Return the uncovered text before each span and after the last one. ``spans`` must be sorted by start."""

    def extract_gaps(text_bytes: Column) -> Column:
        max_ends = prefix_scan(
            F.concat(F.array(F.lit(0)), spans["byte_end"]), F.greatest
        )
        starts = F.concat(spans["byte_start"], F.array(F.length(text_bytes)))
        return F.zip_with(
            max_ends,
            starts,
            lambda end, start: F.substring(text_bytes, end + 1, start - end).cast(
                "string"
            ),
        )

    return let(text.cast("binary"), extract_gaps)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text. Replacements for overlapping spans are concatenated."""

    def apply_replacements(sorted_spans: Column) -> Column:
        segments = F.zip_with(
            text_between_spans(text, sorted_spans),
            sorted_spans["replacement"],
            lambda gap, repl: F.concat_ws("", gap, repl),
        )
        return F.array_join(segments, "")

    return let(F.sort_array(spans), apply_replacements)


def non_overlapping_spans(spans: Column) -> Column:
    """Return the spans that do not overlap any other span, sorted by start."""

    def drop_overlaps(sorted_spans: Column, max_ends: Column) -> Column:
        def is_disjoint(span: Column, i: Column) -> Column:
            prev_max_end = F.get(max_ends, i - 1)
            next_start = F.get(sorted_spans, i + 1)["start"]
            return ~F.coalesce(
                (prev_max_end > span["start"]) | (next_start < span["end"]),
                F.lit(False),
            )

        return F.filter(sorted_spans, is_disjoint)

    return let(
        F.sort_array(spans),
        lambda arr: let(
            prefix_scan(arr["end"], F.greatest), lambda ends: drop_overlaps(arr, ends)
        ),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative integers, doubling the stride at each step."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(arr: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        )

    return let(values.cast("array<int>"), scan)
