import csv
import json
import math
import re
import statistics
from collections import namedtuple
from datetime import UTC, datetime
from functools import cache

from tests.brute_force.tables import (
    MICROS_PER_SECOND,
    group_by,
    mean,
    safe_divide,
    to_utc_datetime,
    format_utc,
)

Score = namedtuple("Score", "record_id record_ts arrived_at title score")
NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def _reject_json_constant(constant):
    raise ValueError(constant)


def decode(payload):
    """Decode a JSON message into ``(title, score)``, or return None if it is invalid."""
    try:
        message = json.loads(payload.decode(), parse_constant=_reject_json_constant)
        if isinstance(message, str):
            message = json.loads(message, parse_constant=_reject_json_constant)
        title, score = message.get("title", ""), message.get("sentiment_score", 0.5)
        if isinstance(score, str) and NUMBER_PATTERN.fullmatch(
            score.strip(" \t\r\n\f\v")
        ):
            score = float(score)
        if (
            type(title) in (str, int, type(None))
            and type(score) in (int, float)
            and math.isfinite(score)
        ):
            return str(title), float(score)
    except (AttributeError, OverflowError, ValueError):
        pass
    return None


@cache
def scores(t):
    decoded = [(row, decode(row.record_value)) for row in t["score_records"]]
    return [
        Score(row.record_id, row.record_ts, row.arrived_at, *fields)
        for row, fields in decoded
        if fields
    ]


def count_and_mean(group):
    return len(group), mean(row.score for row in group)


def group_by_window(rows):
    slide = 10 * MICROS_PER_SECOND
    windowed_rows = [
        ((row.record_ts // slide + offset) * slide, row)
        for row in rows
        for offset in (1, 2, 3)
    ]
    return group_by(
        windowed_rows, lambda entry: (entry[0], entry[1].title), lambda entry: entry[1]
    )


def windows(rows):
    return [
        (end - 30 * MICROS_PER_SECOND, end, title, *count_and_mean(group))
        for (end, title), group in group_by_window(rows).items()
    ]


def label(score):
    return "nan" if score is None else str(round(score, 2))


def leaderboards(rows):
    for window in group_by(windows(rows), lambda row: row[1]).values():
        for rank, row in enumerate(
            sorted(window, key=lambda row: (-round(row[4], 12), row[2])), start=1
        ):
            yield *row, rank, label(row[4])


def _max_record_ts(t):
    return max((row.record_ts for row in scores(t)), default=0)


def _group_by_title(t):
    return group_by(
        sorted(scores(t), key=lambda row: (row.record_ts, row.record_id)),
        lambda row: row.title,
    )


def decode_score_records(t):
    for row in t["score_records"]:
        fields = decode(row.record_value)
        yield row.record_id, row.record_ts, bool(fields), *(fields or (None, None))


def sliding_topic_sentiment(t):
    return windows(scores(t))


def stream_closed_windows(t):
    """Return the windows closed by the watermark, assuming the feed arrives in one batch so no record is late."""
    max_event_ts = _max_record_ts(t)
    return [
        row
        for row in windows(scores(t))
        if row[1] + 30 * MICROS_PER_SECOND <= max_event_ts
    ]


def sentiment_leaderboard(t):
    return leaderboards(scores(t))


def latest_window(t):
    max_event_ts = _max_record_ts(t)
    return [
        row
        for row in leaderboards(scores(t))
        if row[1] <= max_event_ts < row[1] + 10 * MICROS_PER_SECOND
    ]


def live_topic_sentiment(t):
    return [row[:5] for row in latest_window(t)]


def leaderboard_series(t):
    for chart_key, bars in group_by(
        leaderboards(scores(t)), lambda row: (*row[:2], (row[5] - 1) // 50)
    ).items():
        yield *chart_key, [bar[2] for bar in bars], [bar[6] for bar in bars]


def replay_live_results(t):
    for (end, title), group in group_by_window(scores(t)).items():
        yield end, title, *count_and_mean(
            [row for row in group if row.arrived_at < end + 10 * MICROS_PER_SECOND]
        ), *count_and_mean(group)


def topic_daily_upsert(t):
    for key, group in group_by(
        scores(t), lambda row: (to_utc_datetime(row.record_ts).date(), row.title)
    ).items():
        yield *key, *count_and_mean(group), max(row.arrived_at for row in group)


def sentiment_rollup(t):
    for grain, prefix_len in (("hour", 13), ("day", 10), ("total", 0)):
        for period, rows in group_by(
            scores(t), lambda row: format_utc(row.record_ts)[:prefix_len]
        ).items():
            yield grain, period, True, "", *count_and_mean(rows)
            for title, group in group_by(rows, lambda row: row.title).items():
                yield grain, period, False, title, *count_and_mean(group)


def topic_polarization(t):
    for title, group in _group_by_title(t).items():
        values = [row.score for row in group]
        shares = mean(value <= 0.2 for value in values), mean(
            value >= 0.8 for value in values
        )
        yield title, *count_and_mean(group), statistics.median(
            values
        ), *shares, 2 * min(shares)


def stream_topic_bursts(t):
    for title, rows in _group_by_title(t).items():
        bursts = []
        for row in rows:
            if (
                not bursts
                or row.record_ts - bursts[-1][-1].record_ts > 60 * MICROS_PER_SECOND
            ):
                bursts.append([])
            bursts[-1].append(row)
        yield from (
            (title, burst[0].record_ts, burst[-1].record_ts, *count_and_mean(burst))
            for burst in bursts
        )


def sentiment_swings(t):
    for title, bursts in group_by(
        stream_topic_bursts(t), lambda burst: burst[0]
    ).items():
        for prev_burst, burst in zip(bursts, bursts[1:]):
            delta = round(burst[4] - prev_burst[4], 9)
            direction = "up" if delta >= 0.2 else "down" if delta <= -0.2 else "steady"
            yield title, burst[1], *burst[3:], prev_burst[1], prev_burst[4], direction


def smoothed_topic_sentiment(t):
    for title, rows in _group_by_title(t).items():
        buckets = group_by(
            rows, lambda row: row.record_ts - row.record_ts % (600 * MICROS_PER_SECOND)
        )
        for start, group in buckets.items():
            history = [
                (bucket_ts, row)
                for bucket_ts in buckets
                if bucket_ts <= start
                for row in buckets[bucket_ts]
            ]
            weights = [
                0.5 ** ((start - bucket_ts) / (3600 * MICROS_PER_SECOND))
                for bucket_ts, _ in history
            ]
            yield title, start, *count_and_mean(group), statistics.fmean(
                [row.score for _, row in history], weights
            )


def record_delay_profile(t):
    max_event_ts, delays = -math.inf, []
    for _, event_times in sorted(
        group_by(
            t["score_records"], lambda r: r.arrived_at, lambda r: r.record_ts
        ).items()
    ):
        delays += [max_event_ts - event_ts for event_ts in event_times]
        max_event_ts = max(max_event_ts, *event_times)
    for threshold_seconds in (0, 10, 30, 60, 600, 3600, 86400):
        n_late = sum(delay > threshold_seconds * MICROS_PER_SECOND for delay in delays)
        yield threshold_seconds, n_late, safe_divide(n_late, len(delays))


def stream_archive_scores(t):
    return {
        (
            row.record_id,
            to_utc_datetime(row.record_ts).date(),
            row.record_ts,
            row.title,
            row.score,
        )
        for row in scores(t)
    }


def stream_topic_totals(t):
    for title, rows in _group_by_title(t).items():
        yield title, *count_and_mean(rows), rows[0].record_ts, rows[-1].record_ts, rows[
            -1
        ].score


def stream_negative_alerts(t):
    window_stats = windows(scores(t))
    negative_windows = {
        (title, end): (n, avg)
        for _, end, title, n, avg in window_stats
        if n >= 5 and round(avg, 9) < 0.3
    }
    return [
        (title, end, *row)
        for (title, end), row in negative_windows.items()
        if (title, end - 10 * MICROS_PER_SECOND) not in negative_windows
    ]


def _parse_result_line(line):
    try:
        _, window, title, score = next(csv.reader([line], strict=True))
        bounds = re.fullmatch(
            r"Row\(start=datetime.datetime\((.*)\), end=datetime.datetime\((.*)\)\)",
            window,
        ).groups()
        datetime_args = [[int(part) for part in bound.split(", ")] for bound in bounds]
        timestamps = [
            int(datetime(*args, tzinfo=UTC).timestamp()) * MICROS_PER_SECOND
            for args in datetime_args
        ]
    except (AttributeError, ValueError, csv.Error):
        return None
    if (
        line.endswith("\n")
        and all(len(args) in (5, 6) for args in datetime_args)
        and (not score or NUMBER_PATTERN.fullmatch(score))
    ):
        return *timestamps, title, float(score) if score else None
    return None


def _parse_result_file(file):
    return [
        _parse_result_line(line)
        for line in re.findall("[^\n]*\n|[^\n]+", file.csv_text or "")[1:]
    ]


def read_result_files(t):
    for file in t["result_files"]:
        for line_number, fields in enumerate(_parse_result_file(file), start=1):
            yield file.export_id, line_number, bool(fields), *(fields or [None] * 4)


def result_chart_series(t):
    for file in t["result_files"]:
        bars = sorted(
            filter(None, _parse_result_file(file)),
            key=lambda row: (row[3] is None, -(row[3] or 0), row[2]),
        )
        yield file.export_id, [bar[2] for bar in bars], [label(bar[3]) for bar in bars]


def explain_mood_change(t):
    days = sorted(
        group_by(scores(t), lambda row: to_utc_datetime(row.record_ts).date()).items()
    )
    for (_, prev_rows), (day, curr_rows) in zip(days, days[1:]):
        prev_scores, curr_scores = (
            group_by(rows, lambda row: row.title, lambda row: row.score)
            for rows in (prev_rows, curr_rows)
        )
        prev_day_mean = count_and_mean(prev_rows)[1]
        curr_day_mean = count_and_mean(curr_rows)[1]
        for title in {*prev_scores, *curr_scores}:
            curr_share = len(curr_scores[title]) / len(curr_rows)
            prev_share = len(prev_scores[title]) / len(prev_rows)
            curr_mean = mean(curr_scores[title] or prev_scores[title])
            prev_mean = mean(prev_scores[title] or curr_scores[title])
            effects = (
                curr_share * (curr_mean - prev_mean),
                (curr_share - prev_share) * (prev_mean - prev_day_mean),
                curr_day_mean - prev_day_mean,
            )
            means = mean(curr_scores[title]), mean(prev_scores[title])
            yield day, title, curr_share, prev_share, *means, *(
                effect * (abs(effect) >= 1e-12) for effect in effects
            )


def expire_score_history(t):
    def get_retention_key(row):
        age_days = (
            datetime(2024, 3, 18).date() - to_utc_datetime(row.record_ts).date()
        ).days
        tier, bucket_micros = (
            ("raw", 1)
            if age_days < 2
            else (
                ("hour", 3600 * MICROS_PER_SECOND)
                if age_days < 7
                else ("day", 86400 * MICROS_PER_SECOND)
            )
        )
        return (
            tier,
            row.record_ts // bucket_micros * bucket_micros,
            row.title,
            row.record_id if tier == "raw" else None,
        )

    for key, group in group_by(set(scores(t)), get_retention_key).items():
        yield min(row.record_id for row in group), *key[:3], *count_and_mean(group)
