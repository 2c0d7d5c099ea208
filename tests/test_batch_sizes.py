"""Tests for the size of Arrow batches sent to Python workers. The pages and posts here are synthetic."""

import functools

import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F

from tests.odd_tables import (
    micros_at,
    make_board_page,
    make_card,
    make_board_entry,
    generate_edge_case_tables,
    make_search_page,
    make_search_url,
    write_tables,
)
from trendmood.operators.segmenter import Segmenter
from trendmood.plans import pages, streams
from trendmood.plans.inputs import QueryInputs
from trendmood.sources.feed import MessageSink
from trendmood.streaming.publisher import MESSAGE_SCHEMA, score_page_stream

N_PAGES = 240
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Allow headroom: a batch includes the row that pushes it over the 4 MB limit.
MAX_BATCH_BYTES = 5 * 2**20


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    """Write 24 MB each of board and search pages. Each crawl pass has a pinned entry and one topic with one post."""
    padding = f"<!-- {'x' * 100_000} -->"
    board_html = (
        make_board_page(make_board_entry("pinned"), make_board_entry("rain")) + padding
    )
    search_html = make_search_page(make_card("好")) + padding
    tables = {
        "board_pages": [
            (n, 1, micros_at(600 * n), "top", 200, board_html) for n in range(N_PAGES)
        ],
        "search_pages": [
            (n, n, micros_at(600 * n + 1), make_search_url("rain"), 200, search_html)
            for n in range(N_PAGES)
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("bulky"), {**generate_edge_case_tables(), **tables}
    )


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Track the largest Arrow UDF input batch in bytes, starting with the session's batch size limit unset."""

    class MaxAccumulatorParam(AccumulatorParam):
        zero, addInPlace = staticmethod(lambda value: 0), staticmethod(max)

    max_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    arrow_udf = F.arrow_udf

    def make_instrumented_udf(return_type, func):
        @functools.wraps(func)
        def wrapper(*columns):
            max_bytes.add(sum(column.nbytes for column in columns))
            return func(*columns)

        return arrow_udf(return_type)(wrapper)

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: functools.partial(make_instrumented_udf, return_type),
    )
    spark.conf.unset(BATCH_BYTES_KEY)
    yield max_bytes
    spark.conf.unset(BATCH_BYTES_KEY)


def test_pages_are_parsed_in_small_batches(spark, bulky_dir, largest_batch):
    assert [row.text for row in pages.topic_posts(spark, bulky_dir).collect()] == [
        "好"
    ] * N_PAGES
    assert 0 < largest_batch.value < MAX_BATCH_BYTES


def test_session_batch_limit_is_respected(spark, bulky_dir, largest_batch):
    spark.conf.set(BATCH_BYTES_KEY, "512k")
    assert len(pages.topic_posts(spark, bulky_dir).collect()) == N_PAGES
    assert 0 < largest_batch.value < 2**20


def test_heat_weighted_mood_is_computed_in_small_batches(
    spark, bulky_dir, largest_batch
):
    assert [
        row.total_heat for row in pages.heat_weighted_mood(spark, bulky_dir).collect()
    ] == [100] * N_PAGES
    assert 0 < largest_batch.value < MAX_BATCH_BYTES


def test_long_posts_are_segmented_in_small_batches(spark, largest_batch):
    posts = spark.range(N_PAGES, numPartitions=1).selectExpr(
        "concat(id, repeat('x', 50000), '下雨') AS text"
    )
    segmenter = Segmenter(
        spark.createDataFrame([("下雨", 5), ("好", 5)], "word string, freq bigint")
    )
    assert (
        segmenter.space(posts, "text").filter("endswith(text, 'x 下雨 ')").count()
        == N_PAGES
    )
    assert 0 < largest_batch.value < MAX_BATCH_BYTES


def test_end_to_end_pipeline_parses_pages_in_small_batches(
    spark, bulky_dir, largest_batch
):
    assert (
        sum(row.n for row in streams.pages_to_leaderboards(spark, bulky_dir).collect())
        == 3 * N_PAGES
    )
    assert 2**20 < largest_batch.value < MAX_BATCH_BYTES


def test_publisher_uses_small_batches_when_limit_is_unset(
    spark, bulky_dir, odd_inputs, largest_batch, tmp_path
):
    model = odd_inputs.saved_model
    sink = MessageSink(f"{tmp_path}/messages")
    spark.conf.unset(BATCH_BYTES_KEY)
    score_page_stream(
        QueryInputs(spark, bulky_dir).page_stream(), model, sink, str(tmp_path)
    ).awaitTermination()
    assert sink.published(spark, MESSAGE_SCHEMA).count() == N_PAGES
    assert 2**20 < largest_batch.value < MAX_BATCH_BYTES


def test_parse_outcomes_are_counted_in_small_batches(spark, bulky_dir, largest_batch):
    assert (
        sum(row.n_pages for row in pages.page_parse_health(spark, bulky_dir).collect())
        == 2 * N_PAGES
    )
    assert 0 < largest_batch.value < MAX_BATCH_BYTES
