"""Tests for persisted tables and the batch jobs that maintain them."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.brute_force import feed as exact
from tests.brute_force.pages import extract_hot_topics
from tests.brute_force.tables import Tables
from tests.helpers import assert_same_rows, settings
from trendmood.jobs.daily import load_daily_sentiment, read_daily_sentiment
from trendmood.jobs.history import (
    downsample_history,
    history_table,
    load_history,
    read_history,
)
from trendmood.jobs.housekeeping import find_superseded_folders
from trendmood.jobs.pages import load_boards
from trendmood.jobs.scoring import backfill_messages, upsert_post_scores
from trendmood.operators.windows import merge_sums
from trendmood.settings import STRICT
from trendmood.sources.exports import export_snapshot, export_versions, read_snapshot
from trendmood.sources.feed import MessageSink
from trendmood.sources.folders import Versions
from trendmood.sources.quarantine import read_quarantine
from trendmood.sources.upsert_table import UpsertTable
from trendmood.workspace import materialize, scratch_scope, get_shared_folder


def test_upserts_are_idempotent_across_restarts_and_compaction(spark, tmp_path):
    def open_table():
        return UpsertTable(
            spark,
            str(tmp_path),
            "key bigint, n bigint, total double",
            lambda df: merge_sums(df, "key"),
            2,
        )

    table = open_table()
    assert table.read().isEmpty()
    for batch_id in range(7):
        table = open_table() if batch_id == 1 else table
        batch_df = spark.range(batch_id + 1).selectExpr(
            "id AS key", "1L AS n", "0.5D AS total"
        )
        table.upsert(batch_df, batch_id)
        table.upsert(batch_df, batch_id // 2)
    assert_same_rows(
        open_table().read(), [(key, 7 - key, (7 - key) / 2) for key in range(7)]
    )
    assert len({Path(file).parent for file in open_table().read().inputFiles()}) == 3
    assert (
        tmp_path / "batches=0-0-1"
    ).exists(), "the folder of an earlier run must stay"
    assert not (tmp_path / "batches=1-1-1").exists()
    active_dirs = {Path(file).parent.name for file in open_table().read().inputFiles()}
    superseded_dirs = {
        Path(folder).name for folder in find_superseded_folders(spark, str(tmp_path))
    }
    assert superseded_dirs == {path.name for path in tmp_path.iterdir()} - active_dirs


def test_retention_removes_only_versions_from_current_run(spark, tmp_path):
    Versions(spark, str(tmp_path)).replace(spark.range(1))
    versions = Versions(spark, str(tmp_path), keep=1)
    for n_rows in (2, 3):
        versions.replace(spark.range(n_rows))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=0",
        "version=2",
    ]
    assert versions.read("id bigint").count() == 3


def test_failed_write_preserves_current_version(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    versions.replace(spark.range(1))
    with pytest.raises(ZeroDivisionError), versions.new() as version_dir:
        spark.range(5).write.parquet(version_dir)
        raise ZeroDivisionError
    assert versions.read("id bigint").count() == 1


def test_export_round_trips_edge_case_titles(spark, tmp_path):
    titles = [
        "",
        " padded ",
        "a,b",
        'q"uo"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "null",
        "#1",
        "😀",
    ]
    df = spark.createDataFrame(
        [(title, 0.1 + 0.2) for title in titles], "title string, score double"
    )
    export_snapshot(df, export_versions(spark, str(tmp_path)))
    assert_same_rows(
        read_snapshot(spark, str(tmp_path), "title string, score double"), df
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_invalid_pages_are_quarantined_or_raise_in_strict_mode(
    spark, odd_inputs, tmp_path
):
    load_boards(odd_inputs.table("board_pages"), str(tmp_path))
    entries = extract_hot_topics(Tables(odd_inputs.data_dir))
    expected_rejects = [
        (1, None, "no_body"),
        (2, None, "no_container"),
        (4, None, "no_container"),
    ]
    expected_rejects += [
        (snapshot_id, pos, "no_title")
        for snapshot_id, pos, title, heat, _ in entries
        if title is None and heat
    ]
    assert_same_rows(
        read_quarantine(spark, str(tmp_path)).select("row_id", "item_pos", "reason"),
        expected_rejects,
    )
    with settings(spark, {STRICT: "true"}), pytest.raises(
        ValueError, match="of board_pages is unusable"
    ):
        load_boards(odd_inputs.table("board_pages"), str(tmp_path))


def test_daily_load_resumes_after_interruption_and_is_idempotent(
    spark, odd_inputs, tmp_path, monkeypatch
):
    records_df = odd_inputs.table("score_records")
    output_dir = str(tmp_path)
    original_upsert = UpsertTable.upsert

    def upsert_then_interrupt(*args):
        original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", upsert_then_interrupt)
        load_daily_sentiment(records_df, output_dir, through=date(2024, 3, 10))
    assert load_daily_sentiment(records_df, output_dir)[0] == date(2024, 3, 10)
    assert load_daily_sentiment(records_df, output_dir) == []

    tables = Tables(odd_inputs.data_dir)
    assert_same_rows(
        read_daily_sentiment(spark, output_dir), exact.topic_daily_upsert(tables)
    )
    assert read_quarantine(spark, output_dir).count() == len(
        tables["score_records"]
    ) - len(exact.scores(tables))


def test_backfill_publishes_only_messages_missing_from_sink(
    spark, odd_inputs, tmp_path
):
    posts_df = odd_inputs.table("posts")
    sink = MessageSink(str(tmp_path))
    for batch_df in (posts_df.filter("post_id < 40"), posts_df, posts_df):
        backfill_messages(batch_df, odd_inputs.saved_model, sink)
    assert_same_rows(
        sink.published(spark, "post_id bigint"), posts_df.dropna().select("post_id")
    )


def test_rescoring_posts_is_idempotent(odd_inputs, tmp_path):
    posts_df = odd_inputs.table("posts")
    initial_scores_df = upsert_post_scores(
        posts_df, odd_inputs.saved_model, str(tmp_path)
    )
    assert_same_rows(
        upsert_post_scores(
            posts_df.filter("post_id < 40"), odd_inputs.saved_model, str(tmp_path)
        ),
        initial_scores_df,
    )


def test_valid_input_creates_no_quarantine_directory(odd_inputs, tmp_path):
    load_boards(
        odd_inputs.table("board_pages").filter("snapshot_id IN (3, 5)"), str(tmp_path)
    )
    assert not list(tmp_path.iterdir())


def test_downsampling_rewrites_only_expired_days_and_cleans_up_current_run(
    spark, odd_inputs, tmp_path
):
    output_dir = str(tmp_path)
    archived_df = odd_inputs.scores().drop("arrived_at").distinct()
    load_history(archived_df, history_table(spark, output_dir))
    history = history_table(spark, output_dir)
    earliest_days = {date(2024, 3, 9), date(2024, 3, 10)}
    assert downsample_history(history, date(2024, 3, 12)) == earliest_days
    assert downsample_history(history, date(2024, 3, 18)) == {
        *earliest_days,
        date(2024, 3, 11),
    }
    assert downsample_history(history, date(2024, 3, 18)) == set()
    assert not list(tmp_path.glob("history/load=1/day=*"))
    assert [
        Path(folder).parent.name
        for folder in find_superseded_folders(spark, output_dir)
    ] == ["load=0"] * 3
    load_history(archived_df, history)
    assert_same_rows(
        read_history(spark, output_dir),
        exact.expire_score_history(Tables(odd_inputs.data_dir)),
    )


def test_late_records_are_merged_into_downsampled_partitions(spark, tmp_path):
    # Synthetic data: one record on each of three days, plus a late record for each of the first and last days.
    records = [(5, 1, 0.25), (6, 2, 0.5), (7, 8, 0.5), (1, 1, 0.75), (9, 8, 1.0)]
    archived_df = spark.createDataFrame(
        records, "record_id bigint, day int, score double"
    ).selectExpr(
        "record_id",
        "make_timestamp(2024, 3, day, 1, 30, 0, 'UTC') AS record_ts",
        "'a' AS title",
        "score",
    )
    history = history_table(spark, str(tmp_path))
    load_history(archived_df.filter("record_id BETWEEN 5 AND 7"), history)
    downsample_history(history, date(2024, 3, 10))
    for batch_df in archived_df, archived_df, archived_df.filter("record_id = 9"):
        load_history(batch_df, history)
        result_df = read_history(spark, str(tmp_path)).select(
            "first_record_id", "tier", "n", "avg_score"
        )
        assert_same_rows(
            result_df, [(1, "day", 2, 0.5), (6, "day", 1, 0.5), (7, "hour", 2, 0.75)]
        )
    assert sorted(
        folder.parent.name for folder in tmp_path.glob("history/*/day=*")
    ) == ["load=1", "load=2", "load=2"]
