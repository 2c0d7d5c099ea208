"""Encode and decode score feed messages.

A message value is double-encoded UTF-8 JSON: a JSON string containing ``{"title", "time", "sentiment_score"}``.
Encoding and decoding use only Spark's built-in JSON functions.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.clock import format_utc
from trendmood.functions.scores import NEUTRAL_SCORE
from trendmood.functions.text import DECIMAL_NUMBER
from trendmood.operators.columns import with_column_once
from trendmood.sources.quarantine import as_rejects

# The key that existing producers use for every message: a JSON string, including the quotes.
FEED_KEY = json.dumps("ff")

# The title that existing consumers assign to a message whose title is JSON null.
NULL_TITLE = "None"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def build_score_events(
    title: Column | str, timestamp: Column | str, score: Column | str
) -> Column:
    """Build the message payload struct, with the time formatted in UTC at second precision."""
    return F.named_struct(
        F.lit("title"),
        title,
        F.lit("time"),
        format_utc(timestamp),
        F.lit("sentiment_score"),
        score,
    )


def encode_messages(scores: DataFrame, key: Column | None = None) -> DataFrame:
    """Replace ``title`` and ``score`` with ``record_key`` and ``record_value``, using ``record_ts`` as the event time.

    The default key routes all messages to one broker partition. Pass a key such as the title to spread the load.
    """
    payload = F.to_json(
        build_score_events("title", "record_ts", "score"), {"ignoreNullFields": "false"}
    )
    # to_json does not accept plain strings, so wrap the payload in an array to encode it again, then trim the brackets.
    json_array = F.to_json(F.array(payload))
    return scores.withColumns(
        {
            "record_key": (F.lit(FEED_KEY) if key is None else key).cast("binary"),
            "record_value": F.btrim(json_array, F.lit("[]")).cast("binary"),
        }
    ).drop("title", "score")


def _parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value, returning null on failure.

    ``from_json`` ignores trailing content and may skip a corrupt field, so the text is embedded in a wrapper object.
    Trailing content then breaks the syntax or displaces the final ``closed`` field, and skipped fields are reported.
    """

    def extract_single_value(wrapper: Column) -> Column:
        is_valid = (
            wrapper.closed & wrapper.damage.isNull() & (F.size(wrapper["values"]) == 1)
        )
        return F.when(is_valid, F.get(wrapper["values"], 0))

    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    parsed = F.from_json(
        wrapped,
        f"values array<{data_type}>, closed boolean, damage string",
        _STRICT_JSON_OPTIONS,
    )
    # Transform a single-element array so the JSON is parsed once for all checks.
    return F.transform(F.array(parsed), extract_single_value)[0]


def _payload_text(value: Column) -> Column:
    """Return the payload JSON text from a single- or double-encoded message."""
    text = F.try_validate_utf8(value.cast("string"))
    return F.when(text.rlike(r'\A\s*"'), _parse_strict_json(text, "string")).otherwise(
        text
    )


def read_score_event(value: Column) -> Column:
    """Parse a message payload without applying consumer-side validation or defaults."""
    return F.from_json(
        _payload_text(value), "title string, time string, sentiment_score double"
    )


def decode_title(title: Column, payload: Column) -> Column:
    """Decode a string or integer title from its JSON variant.

    A missing title becomes an empty string, JSON null becomes ``NULL_TITLE``, and any other type returns null.
    """
    variant_type = F.schema_of_variant(title)
    raw_title = F.from_json(payload, "title string").title
    return (
        F.when(title.isNull(), "")
        .when(variant_type.isin("STRING", "BIGINT"), title.cast("string"))
        .when(variant_type == "VOID", NULL_TITLE)
        # Beyond 64 bits, only the raw text distinguishes an integer from a decimal.
        .when(raw_title.rlike(r"\A-?[0-9]+\z"), raw_title)
    )


def decode_score(score: Column) -> Column:
    """Decode a finite number, quoted or unquoted, from a JSON variant. Only a missing score defaults to neutral."""
    number = F.regexp_extract(
        score.cast("string"), rf"\A\s*({DECIMAL_NUMBER})\s*\z", 1
    ).try_cast("double")
    return F.when(score.isNull(), NEUTRAL_SCORE).otherwise(number)


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``is_valid, title, score`` to feed records. Invalid records get a null title and score."""
    # Unlike typed fields, variants distinguish missing values from nulls and numbers from quoted numbers.
    fields = _parse_strict_json(
        F.col("payload"), "struct<title: variant, sentiment_score: variant>"
    )
    parsed = records.withColumn(
        "payload", _payload_text(F.col("record_value"))
    ).withColumn("fields", fields)
    message = F.struct(
        F.col("fields").isNotNull().alias("is_object"),
        decode_title(F.col("fields.title"), F.col("payload")).alias("title"),
        decode_score(F.col("fields.sentiment_score")).alias("score"),
    )
    is_valid = "(message.is_object AND message.title IS NOT NULL AND abs(message.score) < double('inf')) IS TRUE"
    return with_column_once(parsed, "message", message).selectExpr(
        *records.columns,
        f"{is_valid} AS is_valid",
        f"if({is_valid}, message.title, NULL) AS title",
        f"if({is_valid}, message.score, NULL) AS score",
    )


def decode_valid_scores(records: DataFrame) -> DataFrame:
    """Return the valid feed records, with ``title`` and ``score`` in place of the key and value."""
    return (
        decode_records(records)
        .filter("is_valid")
        .drop("is_valid", "record_key", "record_value")
    )


def latest_valid_epoch_second(records: DataFrame) -> int | None:
    """Return the latest valid record's timestamp in epoch seconds. Usually only the last minute needs decoding."""

    def get_max_epoch_second(df: DataFrame) -> int | None:
        return df.agg(F.unix_seconds(F.max("record_ts"))).first()[0]

    last_minute = records.filter(
        f"record_ts >= timestamp_seconds({(get_max_epoch_second(records) or 0) - 60})"
    )
    return get_max_epoch_second(
        decode_valid_scores(last_minute)
    ) or get_max_epoch_second(decode_valid_scores(records))


def decode_with_raw_rejects(records: DataFrame) -> DataFrame:
    """Decode records, retaining raw bytes only for invalid ones so the result is cheap to persist and reuse."""
    raw_if_invalid = F.expr("if(is_valid, NULL, record_value)")
    return decode_records(records.drop("record_key")).withColumn(
        "record_value", raw_if_invalid
    )


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Return quarantine rows for invalid decoded records, including their raw bytes."""
    reason = F.expr(
        """CASE WHEN record_value IS NULL THEN 'no_value'
                WHEN NOT is_valid_utf8(string(record_value)) THEN 'not_utf8' ELSE 'bad_message' END"""
    )
    return as_rejects(
        decoded.filter("NOT is_valid"),
        "score_records",
        "record_id",
        reason,
        raw="record_value",
    )
