"""Tests for the built-in queries (against reference SQL and on empty tables) and the end-to-end pipeline."""

import random
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    table,
    add_conflicting_columns,
    write_table,
)
from trendmood.llm import queries
from trendmood.llm.__main__ import main
from trendmood.llm.token_store import read_token_store
from trendmood.workspace import materialize


def run_sql(statement: str, data_dir: str, table_name: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{data_dir}/{table_name}.parquet')"
    )
    return connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_table(data_dir, "embeddings", [], EMBEDDINGS_SCHEMA)
    write_table(data_dir, "pages", [], "page_id bigint, url string")
    return write_table(data_dir, "documents", [], DOCUMENTS_SCHEMA)


@pytest.mark.parametrize(
    ("query", "statement", "name"),
    [
        (
            queries.embedding_duplicate_groups,
            queries.EMBEDDING_DUPLICATE_GROUPS_SQL,
            "embeddings",
        ),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL, "documents"),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL, "embeddings"),
    ],
    ids=["embedding_duplicate_groups", "near_duplicate_groups", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement, name):
    assert_same_rows(query(spark, sample_dir), run_sql(statement, sample_dir, name))


def test_url_rules_match_reference_sql(spark, sample_dir):
    actual = queries.url_verdicts(spark, sample_dir).selectExpr(
        "* EXCEPT (verdict)", "nvl2(rule, verdict, NULL)"
    )
    assert_same_rows(actual, run_sql(queries.URL_RULES_SQL, sample_dir, "pages"))


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.embedding_duplicate_groups,
        queries.document_token_counts,
        queries.token_store_round_trip,
        queries.nearest_vectors,
        queries.source_mix_usage,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert result.collect() == [] and len(result.columns) >= 4


def test_cli_writes_result_and_token_store(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", [(1, None, "a")], DOCUMENTS_SCHEMA)
    main(["token_store_round_trip", "--data", data_dir, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out/result").count() == 1
    assert_same_rows(
        read_token_store(spark, f"{tmp_path}/out/tokens"), [(1, 0, 1, [queries.END_ID])]
    )


def test_each_pipeline_stage_produces_expected_output(spark):
    rng = random.Random(1)
    clean = [prose(rng, rng.randint(60, 200)) for _ in range(90)] + [prose(rng, 20_000)]
    # The email address is synthetic.
    pii_text = f"{prose(rng, 80)} ann@mail.example"
    rejected = [
        clean[0],
        f"{clean[1]} Again.",
        *(junk(rng, 90) for _ in range(20)),
        *EDGE_CASE_TEXTS[:4],
    ]
    rows = [
        (i, text, ["a", "b", None][i % 3], None)
        for i, text in enumerate([*clean, pii_text, *rejected])
    ]
    rows += [rows[5], (None, prose(rng, 70), "a", None)]
    extra_columns = "quality", "kept", "spans", "sanitized_text", "shard"
    docs = add_conflicting_columns(
        table(spark, rows, f"{DOCUMENTS_SCHEMA}, n_chars bigint"), *extra_columns
    )

    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        results[name] = docs.collect()
        assert all(
            row[column] == "extra" for row in results[name] for column in extra_columns
        )

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert id_counts["quality"] == Counter([*range(94), 5, None])
    assert id_counts["near_dedup"] == id_counts["pii"] == Counter([*range(92), None])
    texts = {row.doc_id: row.text for row in results["pii"]}
    sanitized = brute_force.sanitize_texts([*clean, pii_text, rows[-1][1]])[91]
    assert [texts[doc_id] for doc_id in range(92)] == [
        *clean,
        sanitized,
    ] and sanitized.endswith(" [EMAIL]")
    assert {row.n_chars for row in results["pii"]} == {None, len(texts[91])}
    assert id_counts["mix"] == id_counts["byte_bpe"] and set(
        id_counts["mix"].values()
    ) == {1, 2}
    for row in results["byte_bpe"]:
        assert row.ids == brute_force.byte_encoding().encode_ordinary(texts[row.doc_id])
        assert (row.n_tokens, row.decoded_sha256) == (
            len(row.ids),
            brute_force.sha256(texts[row.doc_id].encode()),
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_pipeline_stage_releases_memory(spark, monkeypatch, name):
    rng, release_calls = random.Random(2), []
    docs = table(spark, [(i, prose(rng, 60), "a") for i in range(3)], DOCUMENTS_SCHEMA)
    monkeypatch.setattr("trendmood.memory.release_memory", release_calls.append)
    dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert release_calls
