"""Input table access and the preparation steps that many queries share."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trendmood.operators.corpus import extract_labeled_texts, parse_stop_words
from trendmood.operators.messages import decode_valid_scores
from trendmood.operators.naive_bayes import SentimentModel, train_naive_bayes
from trendmood.operators.pages import parse_boards, parse_searches
from trendmood.operators.preprocessing import Preprocessing
from trendmood.operators.segmenter import Segmenter
from trendmood.sources.landed_pages import combine_pages
from trendmood.sources.models import save_model
from trendmood.sources.tables import read_table, stream_table, table_path
from trendmood.workspace import get_output_folder, repartition_if_small


@dataclass
class QueryInputs:
    """Provides the input tables in ``data_dir`` for a single query run."""

    spark: SparkSession
    data_dir: str

    def table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, table_name), table_name)

    def stream(self, table_name: str) -> DataFrame:
        return stream_table(
            self.spark, table_path(self.data_dir, table_name), table_name
        )

    def spread_stream(self, table_name: str) -> DataFrame:
        """Stream a table, repartitioning it if it is small.

        For jobs that parse inside the streaming plan, where they cannot repartition each micro-batch themselves.
        """
        return repartition_if_small(
            self.stream(table_name), sized_like=self.table(table_name)
        )

    def page_stream(self) -> DataFrame:
        return combine_pages(self.stream("board_pages"), self.stream("search_pages"))

    def posts(self, *columns: str) -> DataFrame:
        return repartition_if_small(self.table("posts").select(*columns))

    def labeled(self, table_name: str) -> DataFrame:
        return extract_labeled_texts(repartition_if_small(self.table(table_name)))

    def scores(self) -> DataFrame:
        return decode_valid_scores(repartition_if_small(self.table("score_records")))

    def boards(self) -> DataFrame:
        return parse_boards(repartition_if_small(self.table("board_pages")))

    def searches(self) -> DataFrame:
        return parse_searches(repartition_if_small(self.table("search_pages")))

    @cached_property
    def output(self) -> str:
        """The output folder for this run."""
        return get_output_folder(self.spark)

    @cached_property
    def segmenter(self) -> Segmenter:
        return Segmenter(self.table("lexicon"))

    @cached_property
    def preprocessing(self) -> Preprocessing:
        return Preprocessing(
            self.segmenter, parse_stop_words(self.table("stopword_lines"))
        )

    @cached_property
    def model(self) -> SentimentModel:
        """The classifier trained on ``train_lines``."""
        return train_naive_bayes(self.labeled("train_lines"), self.preprocessing)

    @cached_property
    def saved_model(self) -> str:
        """The path to :attr:`model`, which is saved on first access."""
        path = f"{self.output}/model"
        save_model(self.model, path)
        return path
