"""Word segmentation of unspaced Han text using a frequency lexicon."""

from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.functions.text import HAN
from trendmood.functions.word_cuts import build_trie, segment_han_words
from trendmood.operators.bloom import BloomFilter
from trendmood.operators.lookup import Lookup
from trendmood.operators.skew import row_bytes
from trendmood.workspace import materialize


class Segmenter:
    """Segments each run of Han characters to maximize the product of its words' relative frequencies.

    ``lexicon`` has the columns ``word`` and ``freq``. Rows without a positive frequency are ignored, and the
    frequencies of duplicate words are summed.
    """

    def __init__(self, lexicon: DataFrame):
        self.lexicon = lexicon.filter("freq > 0 AND word IS NOT NULL").select(
            "word", "freq"
        )

    def frequencies(self) -> DataFrame:
        """Return the total frequency of each word."""
        return self.lexicon.groupBy("word").agg(F.sum("freq").alias("freq"))

    @property
    def total_frequency(self) -> float:
        return self._size.total or 0.0

    def space(self, df: DataFrame, column: str) -> DataFrame:
        """Insert spaces around the Han words in ``column``.

        A lexicon within the broadcast limit is broadcast, which avoids shuffling ``df``. A larger one is joined to
        the texts instead.
        """
        settings.limit_arrow_batches(df.sparkSession)
        if (self._size.n_bytes or 0) <= settings.broadcast_bytes(df.sparkSession):
            return df.withColumn(column, self._space_with_broadcast(column))
        return self._space_with_join(df, column)

    @cached_property
    def _size(self) -> Row:
        return self.lexicon.agg(
            F.sum(row_bytes(self.lexicon)).alias("n_bytes"),
            F.sum(F.col("freq").cast("double")).alias("total"),
            F.max(F.length("word")).alias("longest"),
        ).first()

    @cached_property
    def _space_with_broadcast(self):
        entries = self.lexicon.toArrow()
        trie = self.lexicon.sparkSession.sparkContext.broadcast(
            build_trie(
                entries["word"].to_numpy(),
                entries["freq"].to_numpy(),
                self.total_frequency,
            )
        )

        @F.arrow_udf("string")
        def segment_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                segment_han_words(texts.to_numpy(zero_copy_only=False), trie.value),
                pa.string(),
            )

        return segment_texts

    @cached_property
    def _characters(self) -> Broadcast:
        """Broadcast of the single-character Han entries. There are at most 20,992, which bounds its size."""
        entries = self.frequencies().filter(F.col("word").rlike(rf"\A{HAN}\z"))
        return self.lexicon.sparkSession.sparkContext.broadcast(entries.toArrow())

    @cached_property
    def _words_and_beginnings(self) -> BloomFilter:
        multi_char_entries = self.lexicon.filter("length(word) > 1")
        return BloomFilter.of(
            multi_char_entries.selectExpr(
                "explode(array(word, left(word, 2))) AS word"
            ),
            "word",
        )

    def _space_with_join(self, df: DataFrame, column: str) -> DataFrame:
        """Join each distinct text's substrings to the lexicon, then segment each batch using only its matches.

        Substrings are generated only at positions whose next two characters are a word prefix. Most are still not
        words, and are filtered out before the shuffle. Both checks use a Bloom filter.
        """
        total_freq = self.total_frequency
        char_entries = self._characters
        bloom_filter = self._words_and_beginnings

        @F.arrow_udf("string")
        def segment_texts(texts: pa.Array, entries: pa.Array) -> pa.Array:
            multi_char_entries = (
                pa.Table.from_struct_array(entries.flatten())
                .group_by(["word", "freq"])
                .aggregate([])
            )
            batch_lexicon = pa.concat_tables(
                [char_entries.value, multi_char_entries], promote_options="default"
            )
            trie = build_trie(
                batch_lexicon["word"].to_numpy(),
                batch_lexicon["freq"].to_numpy(),
                total_freq,
            )
            return pa.array(
                segment_han_words(texts.to_numpy(zero_copy_only=False), trie),
                pa.string(),
            )

        lookaheads = F.regexp_extract_all(
            column, F.lit(f"(?=({HAN}{{2,{max(self._size.longest, 2)}}}))"), 1
        )
        keyed = df.withColumn("_digest", F.sha2(column, 256))
        texts = materialize(
            keyed.groupBy("_digest", column).agg(F.count("*").alias("_copies"))
        )

        def generate_candidates(texts_df: DataFrame) -> DataFrame:
            positions = texts_df.select(
                "_digest", F.explode(F.array_distinct(lookaheads)).alias("ahead")
            )
            prefix_hits = bloom_filter.sift(
                positions.withColumn("word", F.substring("ahead", 1, 2))
            )
            lengths = prefix_hits.selectExpr(
                "_digest",
                "ahead",
                "explode(sequence(2, length(ahead))) AS n_characters",
            )
            return bloom_filter.sift(
                lengths.selectExpr("_digest", "left(ahead, n_characters) AS word")
            )

        matches = (
            Lookup(self.frequencies(), ["word"], "freq", self._size.n_bytes, total_freq)
            .attach(texts, expand=generate_candidates)
            .groupBy("_digest")
            .agg(F.collect_set(F.struct("word", "freq")).alias("entries"))
        )
        segmented = (
            texts.join(matches, "_digest", "left")
            .withColumn(column, segment_texts(column, "entries"))
            .drop("entries")
        )
        digest_lookup = Lookup.measure(materialize(segmented), ["_digest"], "_copies")
        return digest_lookup.attach(keyed.drop(column), "left").select(df.columns)
