"""Load stored pages, parsing each one once and quarantining invalid records."""

from pyspark.sql import DataFrame

from trendmood.operators.board_sentiment import score_board_posts
from trendmood.operators.pages import (
    parse_boards,
    parse_landed_pages,
    parse_searches,
    rejected_boards,
    rejected_searches,
    searches_without_board,
)
from trendmood.sources.landed_pages import combine_pages
from trendmood.sources.models import load_model
from trendmood.sources.quarantine import write_quarantine
from trendmood.workspace import materialize, repartition_if_small


def load_boards(board_pages: DataFrame, output: str) -> DataFrame:
    """Parse board pages, quarantining invalid pages and entries under ``output``."""
    boards = materialize(parse_boards(repartition_if_small(board_pages)))
    write_quarantine(rejected_boards(boards), output)
    return boards


def load_searches(search_pages: DataFrame, output: str) -> DataFrame:
    """Parse search pages, quarantining invalid pages and cards under ``output``."""
    searches = materialize(parse_searches(repartition_if_small(search_pages)))
    write_quarantine(rejected_searches(searches), output)
    return searches


def load_landed_pages(
    pages: DataFrame, output: str, batch_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse ``landed_pages`` rows into boards and search pages, quarantining rejects under ``output``."""
    boards, searches = parse_landed_pages(repartition_if_small(pages))
    rejects = (
        rejected_boards(boards)
        .union(rejected_searches(searches))
        .union(searches_without_board(boards, searches))
    )
    write_quarantine(rejects, output, batch_id)
    return boards, searches


def score_stored_pages(
    board_pages: DataFrame, search_pages: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Score the posts of every ranked topic with the saved model, quarantining rejects under ``output``."""
    model = load_model(board_pages.sparkSession, model_path)
    return score_board_posts(
        *load_landed_pages(combine_pages(board_pages, search_pages), output), model
    )
