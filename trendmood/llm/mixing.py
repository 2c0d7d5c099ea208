"""Mix sources according to target weights, producing shards that are stratified by source.

Each source is treated as a stream of words that cycles through its documents in seeded order until it reaches its
target. The stream is split into blocks, and each document belongs to the block in which it starts. A splitting tree
assigns blocks to shards, and rows are then shuffled within each shard. Planning uses only word counts; text is not
shuffled until the mixed documents are requested.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.llm.frames import PassthroughColumns
from trendmood.llm.splitting_tree import MAX_BLOCKS, assign_blocks_to_shards
from trendmood.operators.ordered import with_row_number, with_running_sum
from trendmood.operators.skew import broadcast_if_small, fits_broadcast, salted_join
from trendmood.workspace import materialize, repartition_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Maps a source's name and zero-based index to its weight. Sources are sorted by code point, with null last.
WeightFunction = Callable[[Column, Column], Column]


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
    )
    return lambda source, _: F.coalesce(weight_map[source], F.lit(default))


def repeating_weights(cycle: Sequence[float]) -> WeightFunction:
    return lambda _, index: F.lit([float(weight) for weight in cycle])[
        index % len(cycle)
    ]


@dataclass(frozen=True)
class MixPlan:
    """Sampling and shard assignment plan for ``docs``.

    ``sizes`` has one row per input row, keyed by ``row_id``. ``placements`` has one row per sampled copy of an input
    row, with its ``copy`` number, its ``shard`` and the number of words sampled (``n_words``).
    """

    docs: DataFrame
    sizes: DataFrame
    placements: DataFrame
    n_shards: int
    seed: int

    def usage(self) -> DataFrame:
        """Return word counts per input row: its ``size`` and words ``taken``, and its source's size and ``target``."""
        sampled_counts = self.placements.groupBy("row_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sizes.join(sampled_counts, "row_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document copy, in shuffled order with one partition per ``shard``.

        Rows with the same id, source and text are treated as interchangeable.
        """
        passthrough = PassthroughColumns(self.docs, ["shard"], used=["text"])
        keyed_docs = self.docs.select(
            _content_key().alias("content"), *passthrough.hidden
        )
        if not self.sizes.groupBy("content").count().filter("count > 1").isEmpty():
            keyed_docs = keyed_docs.dropDuplicates(["content"])
        placements = materialize(self.placements.drop("row_id"))
        if fits_broadcast(placements):
            sampled = keyed_docs.join(F.broadcast(placements), "content")
        else:
            sampled = salted_join(placements, keyed_docs, ["content"])

        truncated_text = F.array_join(
            F.slice(
                F.split("text", _WORD_END_PATTERN), 1, F.col("n_words").cast("int")
            ),
            "",
        )
        sampled = sampled.withColumn(
            "text", F.when(F.col("is_whole"), F.col("text")).otherwise(truncated_text)
        )
        shuffled = sampled.repartitionById(self.n_shards, "shard").sortWithinPartitions(
            F.xxhash64(F.lit(self.seed), "content", "copy"), "content", "n_words"
        )
        return shuffled.select(*passthrough.restored, "shard")


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    whole_documents: bool = False,
    n_shards: int | None = None,
    block_words: int = 8_192,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of ``total_share`` times the total word count across sources according to ``weights``.

    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed to the other
    sources. Every document in a source is sampled once before any is repeated. The last sampled document is truncated
    to meet the target to the nearest word; with ``whole_documents`` it is kept or dropped, whichever is closer.
    The block size grows beyond ``block_words`` if the block count would approach a billion. ``n_shards`` defaults to
    the number of shuffle partitions. The sample depends on the rows and the seed, not on partitioning or shard count.

    A null source is treated as a regular source. Texts that are null or have no words have size 0 and are never
    sampled. There is no limit on text length. Ids may be null or duplicated, and duplicate rows count separately.
    """
    n_shards = n_shards or settings.shuffle_partitions(docs.sparkSession)
    doc_sizes = materialize(
        repartition_if_small(docs.select("doc_id", "source", "text")).select(
            "doc_id",
            F.expr(
                "struct(source IS NULL AS is_null, coalesce(source, '') AS name) AS origin"
            ),
            _content_key().alias("content"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("bigint")
            .alias("size"),
        )
    )
    # Compute one global running sum in slices so that a large source does not cause partition skew.
    ordered = with_running_sum(
        doc_sizes,
        "end",
        F.col("size"),
        ["origin", F.xxhash64(F.lit(seed), "content"), "content"],
    )
    ordered = materialize(
        ordered.selectExpr(
            "*", "end - size AS start", "monotonically_increasing_id() AS row_id"
        )
    )

    sources = ordered.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("source_start")
    )
    source_name = F.when(~F.col("origin.is_null"), F.col("origin.name"))
    sources = with_row_number(sources, "source_number", ["origin"])
    sources = materialize(
        sources.withColumn(
            "weight", weights(source_name, F.col("source_number") - 1).cast("double")
        )
    )
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    block_words = max(block_words, math.ceil(budget / MAX_BLOCKS))
    sources = _with_targets(sources, budget, max_repeats).withColumn(
        "stream_words", F.round("target").cast("bigint")
    )

    if fits_broadcast(sources):
        sizes = ordered.join(F.broadcast(sources), "origin")
    else:
        sizes = salted_join(ordered, sources, ["origin"])
    quotas = sources.select(
        "source_number", F.ceil(F.col("stream_words") / block_words).alias("quota")
    )
    block_shards = broadcast_if_small(
        materialize(assign_blocks_to_shards(quotas, n_shards, seed))
    )
    placements = _plan_document_copies(sizes, block_words, whole_documents).join(
        block_shards, ["source_number", "block"]
    )
    return MixPlan(
        docs, sizes, placements.drop("source_number", "block"), n_shards, seed
    )


def _content_key() -> Column:
    """Build a join key from the id and a hash of source and text. Using a struct lets null ids match in joins."""
    return F.struct(
        "doc_id",
        F.xxhash64(F.isnull("source"), "source", F.lit(0), "text").alias("digest"),
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _plan_document_copies(
    sizes: DataFrame, block_words: int, whole_documents: bool
) -> DataFrame:
    """Return one row per document copy that starts within its source's stream, along with its starting block."""
    n_words_expr = (
        "if(2 * room >= size, size, 0)" if whole_documents else "least(size, room)"
    )
    return (
        sizes.withColumn("start", F.col("start") - F.col("source_start"))
        .filter("size > 0 AND start < stream_words")
        .withColumn(
            "copy",
            F.expr("explode(sequence(0L, (stream_words - start - 1) DIV source_size))"),
        )
        .withColumn("start", F.expr("start + copy * source_size"))
        .withColumn("room", F.expr("stream_words - start"))
        .withColumn("n_words", F.expr(n_words_expr))
        .filter("n_words > 0")
        .selectExpr(
            "row_id",
            "content",
            "copy",
            "n_words",
            "n_words = size AS is_whole",
            "source_number",
            f"start DIV {block_words} AS block",
        )
    )
