"""End-to-end CLI tests, from input files to stored results."""

import pytest

from tests.brute_force import expected_rows
from tests.brute_force.tables import Tables
from tests.helpers import assert_same_rows
from tests.odd_tables import generate_edge_case_tables, write_table
from trendmood.cli import main
from trendmood.jobs.application import read_leaderboards
from trendmood.jobs.history import read_history
from trendmood.operators.windows import LEADERBOARD_SCHEMA
from trendmood.sources.exports import read_snapshot


@pytest.fixture
def trendmood(spark, capsys):
    """Provide a function that runs a CLI command in the test session and returns its stdout."""

    def run(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out

    return run


def filter_latest_window(leaderboards: list[tuple]) -> list[tuple]:
    latest_start = max(row[0] for row in leaderboards)
    return [row for row in leaderboards if row[1] == latest_start]


def test_train_from_text_files_and_predict(trendmood, tmp_path):
    files = {
        "train": "1,1,开心开心\r\n2,1,开心, 今天的\n3,0,难过今天\n4,1\n",
        "test": "1,1,开心\n2,0,难过\n",
        "lexicon": "开心 10 a\n难过 10\n今天 10\n",
        "stopwords": " 的\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    report = trendmood(
        f"train {' '.join(f'--{name} {tmp_path / name}' for name in files)} --model {tmp_path}/model"
    )
    assert "weighted avg|1.0" in report
    assert f"{40 / 47:.10f}"[:-1] in trendmood(
        f"predict --model {tmp_path}/model 开心的"
    )
    assert "too_few_fields" in trendmood(f"show quarantine --output {tmp_path}/model")


def test_run_picks_up_newly_landed_pages(spark, trendmood, odd_dir, tmp_path):
    train_args = (
        f"--train {odd_dir}/train_lines.parquet --lexicon {odd_dir}/lexicon.parquet"
    )
    train_args += f" --stopwords {odd_dir}/stopword_lines.parquet"
    for delivery in range(2):
        for table, pass_id_index in (("board_pages", 0), ("search_pages", 1)):
            write_table(
                tmp_path / table,
                table,
                [
                    r
                    for r in generate_edge_case_tables()[table]
                    if r[pass_id_index] % 2 == delivery
                ],
            )
        page_args = (
            f"--boards {tmp_path}/board_pages --searches {tmp_path}/search_pages"
        )
        trendmood(f"land {page_args} --pages {tmp_path}/landed --delivery {delivery}")
        trendmood(f"run {train_args} --pages {tmp_path}/landed --output {tmp_path}/out")

    expected = list(expected_rows("pages_to_leaderboards")(Tables(odd_dir)))
    assert_same_rows(read_leaderboards(spark, f"{tmp_path}/out"), expected)
    assert_same_rows(
        read_snapshot(spark, f"{tmp_path}/out", LEADERBOARD_SCHEMA),
        filter_latest_window(expected),
    )

    files_before = set((tmp_path / "out").rglob("*"))
    trendmood(
        f"run {train_args} --pages {tmp_path}/landed --max-files 1 --output {tmp_path}/out"
    )
    assert set((tmp_path / "out").rglob("*")) == files_before
    assert (
        len(list(tmp_path.glob("out/model/version=*")))
        == len(list(tmp_path.glob("out/model/quarantine/*")))
        == 1
    )


def test_consume_file_source_and_chart_export(spark, trendmood, odd_dir, tmp_path):
    trendmood(
        f"consume --source {odd_dir}/score_records.parquet --clock feed --once --output {tmp_path}"
    )
    trendmood(f"show live-chart --output {tmp_path} --copy-to {tmp_path}/chart")
    expected = filter_latest_window(
        list(expected_rows("leaderboard_series")(Tables(odd_dir)))
    )
    assert expected
    assert_same_rows(spark.read.parquet(f"{tmp_path}/chart"), expected)


def test_backfilled_messages_can_be_archived(spark, trendmood, odd_inputs, tmp_path):
    posts_path = f"{odd_inputs.data_dir}/posts.parquet"
    trendmood(
        f"backfill --posts {posts_path} --model {odd_inputs.saved_model} --key-by-title --sink {tmp_path}/feed"
    )
    trendmood(f"follow archive --source {tmp_path}/feed --once --output {tmp_path}/out")
    assert (
        spark.read.parquet(f"{tmp_path}/out/archive").count()
        == odd_inputs.table("posts").dropna().count()
    )
    trendmood(f"load-history --archive {tmp_path}/out --output {tmp_path}/history")
    trendmood(f"expire --today 2024-03-20 --ages 1 3 --output {tmp_path}/history")
    totals = read_history(spark, f"{tmp_path}/history").groupBy("tier").sum("n")
    assert_same_rows(totals, [("day", odd_inputs.table("posts").dropna().count())])


@pytest.mark.parametrize(
    "command, table, query",
    [
        (
            "score --posts {odd}/posts.parquet --model {model}",
            "post-scores",
            "score_posts",
        ),
        (
            "follow-posts --posts {odd}/posts.parquet --model {model} --once",
            "windows",
            "stream_score_posts",
        ),
        (
            "load-days --records {odd}/score_records.parquet",
            "days",
            "topic_daily_upsert",
        ),
        (
            "follow bursts --source {odd}/score_records.parquet --option maxFilesPerTrigger 1 --once",
            "bursts",
            "stream_topic_bursts",
        ),
        (
            "follow-pages --boards {odd}/board_pages.parquet --searches {odd}/search_pages.parquet --once",
            "page-matches",
            "stream_match_pages",
        ),
    ],
)
def test_stored_table_can_be_exported(
    spark, trendmood, odd_inputs, tmp_path, command, table, query
):
    trendmood(
        f"{command.format(odd=odd_inputs.data_dir, model=odd_inputs.saved_model)} --output {tmp_path}"
    )
    trendmood(f"show {table} --output {tmp_path} --copy-to {tmp_path}/copy")
    expected = list(expected_rows(query)(Tables(odd_inputs.data_dir)))
    assert spark.read.parquet(f"{tmp_path}/copy").count() == len(expected)


def test_model_trained_from_stream_scores_sentences(
    spark, trendmood, odd_dir, tmp_path
):
    tokenizer_args = f"--lexicon {odd_dir}/lexicon.parquet --stopwords {odd_dir}/stopword_lines.parquet"
    model_arg = f"--model {tmp_path}/model"
    trendmood(
        f"follow-labels --lines {odd_dir}/train_lines.parquet {tokenizer_args} {model_arg} --once --output {tmp_path}/labels"
    )
    trendmood(
        f"score-sentences --posts {odd_dir}/posts.parquet {model_arg} --output {tmp_path}"
    )
    expected = expected_rows("sentence_mean_sentiment")(Tables(odd_dir))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result/version=0"), expected)


def test_chart_from_csv_files(spark, trendmood, odd_dir, tmp_path):
    export_id, _, content = generate_edge_case_tables()["result_files"][-1]
    (tmp_path / "result.csv").write_bytes(content.encode())
    trendmood(f"chart --files {tmp_path}/result.csv --output {tmp_path}/out")
    expected = [
        row[1:]
        for row in expected_rows("result_chart_series")(Tables(odd_dir))
        if row[0] == export_id
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/result/version=0").drop("export_id"),
        expected,
    )


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("show totals --output {tmp}/typo", "no folder"),
        ("predict --model {tmp} text", "Nothing has been saved"),
        (
            "train --train {odd}/train_lines.parquet --alpha 0 --model {tmp}",
            "must be positive",
        ),
    ],
)
def test_user_errors_exit_with_clear_message(
    trendmood, odd_dir, tmp_path, command, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        trendmood(command.format(tmp=tmp_path, odd=odd_dir))


def test_query_saves_intermediate_tables_under_output_dir(trendmood, odd_dir, tmp_path):
    trendmood(f"query approx_distinct_posts --data {odd_dir} --output {tmp_path}")
    assert list(tmp_path.glob("run=0/text_sketches/*/*.parquet"))


def test_character_pair_and_pretrained_models_show_class_probabilities(
    trendmood, odd_dir, tmp_path
):
    (tmp_path / "train").write_text("1,0,ab\n2,3,cd\n3,5,cd\n4,5,cd\n")
    trendmood(
        f"train --train {tmp_path}/train --tokenizer character-pairs --model {tmp_path}/pairs"
    )
    output = trendmood(f"predict --model {tmp_path}/pairs unseen xABx")
    assert (
        output.count("{0 -> 0.25, 3 -> 0.25, 5 -> 0.5}") == 1
        and "{0 -> 0.4444" in output
    )
    trendmood(
        f"import-model --words {odd_dir}/pretrained_words.parquet --model {tmp_path}/pretrained"
    )
    assert "{0 -> 0.5, 1 -> 0.5}" in trendmood(
        f"predict --model {tmp_path}/pretrained Great"
    )


def test_extended_lexicon_can_be_reused_for_training(
    spark, trendmood, odd_dir, tmp_path
):
    train_args = f"--train {odd_dir}/train_lines.parquet --stopwords {odd_dir}/stopword_lines.parquet"
    posts_arg = f"--posts {odd_dir}/posts.parquet"
    model_arg = f"--model {tmp_path}/model"
    trendmood(
        f"retrain {posts_arg} {train_args} --lexicon {odd_dir}/lexicon.parquet --new-lexicon {tmp_path}/words {model_arg}"
    )
    trendmood(f"train {train_args} --lexicon {tmp_path}/words {model_arg}")
    assert (
        spark.read.parquet(f"{tmp_path}/model/version=1/lexicon")
        .filter("word = '乌拉圭'")
        .count()
        == 1
    )
    trendmood(f"calibrate --held-out {odd_dir}/test_lines.parquet {model_arg}")
    trendmood(f"topic-means {posts_arg} {model_arg} --output {tmp_path}")
    assert (
        spark.read.parquet(f"{tmp_path}/result/version=0")
        .filter("calibrated_mean != raw_mean")
        .count()
    )
