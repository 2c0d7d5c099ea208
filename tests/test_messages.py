"""Tests for encoding and decoding feed messages. The corrupted messages here are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import feed as exact
from tests.brute_force.model import score
from tests.brute_force.tables import Tables, format_utc
from tests.helpers import assert_same_rows, collect_rows
from tests.odd_tables import make_message
from trendmood.functions.scores import format_score
from trendmood.operators.messages import (
    decode_records,
    encode_messages,
    decode_valid_scores,
)
from trendmood.plans.posts import backfill_score_messages
from trendmood.sources.feed import (
    MessageSink,
    Subscription,
    as_kafka_records,
    project_envelope,
)
from trendmood.sources.tables import SCHEMAS


def test_encode_decode_round_trip(spark):
    rng = random.Random(0)
    titles = [
        "".join(rng.choices('a甲😀"\\/[]{}\n\x00 ', k=rng.randint(0, 8)))
        for _ in range(300)
    ]
    input_rows = [
        (title, rng.random() * 10.0 ** rng.randint(-300, 2))
        for title in [*titles, "null", "7"]
    ]
    scores = spark.createDataFrame(input_rows, "title string, score double").withColumn(
        "record_ts", F.current_timestamp()
    )
    assert sorted(
        collect_rows(
            decode_valid_scores(encode_messages(scores)).select("title", "score")
        )
    ) == sorted(input_rows)


def test_decoder_matches_strict_parser_on_corrupted_messages(spark):
    rng = random.Random(0)

    def corrupt(value: bytes) -> bytes:
        position = rng.randint(0, len(value))
        noise = bytes(rng.choices(b'"\\{}[],: 0.e-\n\xff', k=rng.randint(0, 2)))
        return value[:position] + noise + value[position + 1 :]

    values = [
        corrupt(make_message(rng.choice(["a", 12]), rng.choice([0.25, "1"]), n % 2))
        for n in range(5000)
    ]
    decoded = decode_records(
        spark.createDataFrame([(value,) for value in values], "record_value binary")
    )
    expected = [
        (value, bool(fields := exact.decode(value)), *(fields or (None, None)))
        for value in values
    ]
    assert_same_rows(decoded, expected)


def test_backfilled_messages_contain_exactly_title_time_and_score(spark, odd_dir):
    tables = Tables(odd_dir)
    posts_by_id = {
        post.post_id: post
        for post in tables["posts"]
        if None not in (post.title, post.text)
    }
    rows = collect_rows(backfill_score_messages(spark, odd_dir))
    assert sorted(row.post_id for row in rows) == sorted(posts_by_id)
    for row in rows:
        post = posts_by_id[row.post_id]
        assert (row.record_key, row.record_ts) == ('"ff"', post.seen_at)
        assert json.loads(json.loads(row.record_value)) == {
            "title": post.title,
            "time": format_utc(post.seen_at),
            "sentiment_score": pytest.approx(score(tables, post.text)),
        }


def test_messages_round_trip_through_kafka_schema(spark):
    scores = spark.range(4).selectExpr(
        "'甲' AS title", "id / 4 AS score", "timestamp_seconds(0) AS record_ts"
    )
    messages = encode_messages(scores, key=F.col("title")).withColumn(
        "record_id", F.xxhash64("record_value")
    )
    kafka_records = as_kafka_records(messages).selectExpr(
        "*",
        "'t' AS topic",
        "0 AS partition",
        "monotonically_increasing_id() AS offset",
        "now() AS timestamp",
    )
    records = project_envelope(kafka_records)
    assert ", ".join(map(" ".join, records.dtypes)) == SCHEMAS["score_records"]
    assert (
        records.filter("string(record_key) = '甲'")
        .select("record_id")
        .distinct()
        .count()
        == 4
    )
    assert_same_rows(
        decode_valid_scores(records).select("title", "score", "record_ts"), scores
    )


def test_shared_sink_deduplicates_batches_per_sender(spark, tmp_path):
    messages = encode_messages(
        spark.sql(
            "SELECT 'A' AS title, 0.5D AS score, timestamp_seconds(0) AS record_ts"
        )
    )
    sink = MessageSink(str(tmp_path))
    for sender in ("one", "other", "one"):
        sink.publish(messages, sender, batch_id=0)
    record_ids = collect_rows(sink.published(spark, "record_id bigint"))
    assert len(record_ids) == len(set(record_ids)) == 2


def test_invalid_broker_config_is_rejected():
    with pytest.raises(ValueError, match="subscribePattern"):
        Subscription("listen", "scores")
    with pytest.raises(ValueError, match="topic"):
        MessageSink("receipts", servers="broker.example:9092")


def test_format_score_rounds_exact_binary_value(spark):
    scores = [n / 2000 for n in range(-2000, 2001)] + [
        -0.0,
        1e-300,
        12345.675,
        float("inf"),
        float("nan"),
        None,
    ]
    df = spark.createDataFrame([(value,) for value in scores], "score double")
    assert [row[0] for row in df.select(format_score(df.score)).collect()] == list(
        map(exact.label, scores)
    )
