"""Compare every query that has an exact result with its brute-force and SQL reference implementations."""

import duckdb
import pytest

from tests.brute_force import expected_rows
from tests.brute_force.tables import Tables, arrow_to_rows
from tests.helpers import LOW_LIMIT_CONF, assert_same_rows, settings
from tests.odd_tables import generate_edge_case_tables, write_tables
from trendmood.plans.catalog import all_queries, load_reference_sql, queries_with_sql
from trendmood.sources.tables import table_path

QUERIES = all_queries()


def assert_matches_brute_force(spark, name, data_dir):
    expected = list(expected_rows(name)(Tables(data_dir)))
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
    return expected


@pytest.mark.parametrize("name", [name for name in QUERIES if expected_rows(name)])
def test_matches_brute_force_on_edge_cases(spark, odd_dir, name):
    assert assert_matches_brute_force(spark, name, odd_dir)


@pytest.mark.parametrize("name", queries_with_sql())
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in generate_edge_case_tables():
            conn.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = conn.sql(load_reference_sql(name)).to_arrow_table()
    result_df = QUERIES[name](spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert expected.num_rows
    assert_same_rows(result_df, arrow_to_rows(expected))


@pytest.mark.parametrize(
    "name",
    [
        "class_probabilities",
        "cross_validate_smoothing",
        "related_hashtags",
        "topic_board_stays",
        "sentiment_by_board_rank",
        "sentiment_leaderboard",
        "record_delay_profile",
        "topic_polarization",
    ],
)
def test_large_data_plan_matches_brute_force(spark, odd_dir, name):
    with settings(spark, LOW_LIMIT_CONF):
        assert_matches_brute_force(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "evaluate_sentiment_model",
        "threshold_curve",
        "held_out_auc",
        "score_calibration",
        "cross_validate_smoothing",
        "record_delay_profile",
        "live_topic_sentiment",
        "calibrate_topic_sentiment",
        "expire_score_history",
        "pages_to_leaderboards",
    ],
)
def test_empty_tables(spark, tmp_path, name):
    assert_matches_brute_force(
        spark,
        name,
        write_tables(tmp_path, {table: [] for table in generate_edge_case_tables()}),
    )


@pytest.mark.parametrize("name", ["predict_test_labels", "most_telling_terms"])
@pytest.mark.parametrize(
    "lines",
    [["junk"], ["1,1,好", "2,1,坏"], ["1,-1,", "2,3,😀", "3,3,的"]],
    ids=["no class", "one class", "no terms"],
)
def test_model_handles_degenerate_training_data(spark, tmp_path, name, lines):
    assert_matches_brute_force(
        spark,
        name,
        write_tables(
            tmp_path,
            {**generate_edge_case_tables(), "train_lines": list(enumerate(lines))},
        ),
    )
