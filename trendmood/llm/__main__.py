"""CLI for the corpus operators: ``python -m trendmood.llm QUERY --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trendmood.llm import queries
from trendmood.session import build_session
from trendmood.workspace import scratch_scope, storing_in

_QUERIES = (
    queries.document_quality,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.embedding_duplicate_groups,
    queries.nearest_vectors,
    queries.personal_data_spans,
    queries.source_mix_usage,
    queries.document_token_counts,
    queries.byte_bpe_round_trip,
    queries.token_store_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(
        prog="trendmood.llm", description="Apply a corpus operator to a whole table."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, pages or embeddings as NAME.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the result and for what the query stores",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark), storing_in(args.output):
        queries_by_name[args.query](spark, args.data).write.parquet(
            f"{args.output}/result"
        )


if __name__ == "__main__":
    main()
