"""Preprocess a DataFrame's ``text`` column into tokens, words and terms."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood.functions.text import (
    NEGATORS,
    clean_text,
    keep_alpha_tokens,
    merge_negation,
    normalize_terms,
    split_tokens,
)
from trendmood.operators.columns import with_column_once
from trendmood.operators.segmenter import Segmenter

Tokenizer = Callable[[Column], Column]


@dataclass(frozen=True)
class Preprocessing:
    """Pipeline that converts text to terms. A model uses the same pipeline for training and inference.

    The default steps are cleaning, word segmentation, filtering to alphabetic tokens, negation merging and
    lowercasing. A custom ``tokenizer`` replaces the last three steps by mapping the text column to an array of terms.
    Without a ``segmenter``, words are split only on spaces and punctuation. ``stopwords`` must have a ``word``
    column.

    Each method replaces ``text`` with its result and preserves the other columns. Null text produces null.
    """

    segmenter: Segmenter | None = None
    stopwords: DataFrame | None = None
    clean: bool = True
    negators: tuple[str, ...] = NEGATORS
    tokenizer: Tokenizer | None = None

    def spaced(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``spaced``: the cleaned text with spaces between Chinese words."""
        text = F.col("text")
        df = df.withColumn("spaced", clean_text(text) if self.clean else text).drop(
            "text"
        )
        return self.segmenter.space(df, "spaced") if self.segmenter else df

    def tokens(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``tokens``: all words, numbers and symbols, preserving order and case."""
        return self._derive(df, "tokens", split_tokens)

    def words(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``words``: alphabetic tokens with negations merged, joined by single spaces."""
        return self._derive(df, "words", self._words_of)

    def terms(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``terms``: an array of term occurrences, including stop words."""
        return self._derive(df, "terms", self.terms_of)

    def terms_of(self, text: Column) -> Column:
        """Extract terms from text already processed by :meth:`spaced`."""
        return (
            F.array_compact(self.tokenizer(text))
            if self.tokenizer
            else normalize_terms(self._words_of(text))
        )

    def remove_stopwords(self, df: DataFrame) -> DataFrame:
        """Drop rows whose ``term`` exactly matches a stop word."""
        if self.stopwords is None:
            return df
        return df.join(
            self.stopwords.selectExpr("word AS term"), "term", "left_anti"
        ).select(df.columns)

    def term_counts(self, df: DataFrame) -> DataFrame:
        """Return one row per text and distinct ``term`` with its term frequency ``tf``, excluding stop words."""
        return self.count_within_rows(self.terms(df), keep_rows=False)

    def count_within_rows(
        self, documents: DataFrame, keep_rows: bool = True
    ) -> DataFrame:
        """Compute :meth:`term_counts` for rows that already have a ``terms`` column.

        Terms are counted within each row to avoid a shuffle. With ``keep_rows``, every document also emits a row
        with a null term and count, so documents without terms are retained in downstream aggregations.
        """
        # Start index of each run of equal terms in the sorted array. The last bound marks the end of the array.
        run_bounds = "filter(sequence(0, size(sorted)), i -> NOT get(sorted, i) <=> get(sorted, i - 1))"
        counts = (
            with_column_once(documents, "sorted", F.sort_array("terms"))
            .withColumn("bounds", F.expr(run_bounds))
            .selectExpr("*", "posexplode_outer(bounds) AS (run, start)")
            .select(
                *documents.drop("terms").columns,
                F.expr("get(sorted, start) AS term"),
                F.expr("bigint(get(bounds, run + 1) - start) AS tf"),
            )
        )
        return self.remove_stopwords(
            counts if keep_rows else counts.filter("term IS NOT NULL")
        )

    def _derive(
        self, df: DataFrame, name: str, transform: Callable[[Column], Column]
    ) -> DataFrame:
        return with_column_once(self.spaced(df), name, transform(F.col("spaced"))).drop(
            "spaced"
        )

    def _words_of(self, text: Column) -> Column:
        return merge_negation(keep_alpha_tokens(text), self.negators)
