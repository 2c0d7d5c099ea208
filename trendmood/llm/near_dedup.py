"""Near-duplicate detection using an LSH forest and the Jaccard similarity of word shingles.

Only the connected components are needed, so pairs that are already connected are never compared:

1. Link documents with identical shingle sets by digest, and index one representative per set in the forest.
2. Compare each representative with its nearest neighbour in the forest and with the centre of its crowded regions.
   This connects most of a component with a few comparisons per document, regardless of component size.
3. Compare the remaining neighbours that are still in different components. To avoid missing pairs when a crowded
   region is split, run an exact prefix filter on the regions that still span multiple components.

Every edge between different shingle sets is verified against the full, unhashed sets.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmood.llm import ragged
from trendmood.llm.frames import (
    PassthroughColumns,
    find_connected_components,
    with_component_id,
)
from trendmood.llm.lsh_forest import LSHForest
from trendmood.llm.shingles import hash_shingles, shingle_set
from trendmood.llm.words import releases_memory, iter_text_chunks
from trendmood.operators.skew import broadcast_if_small, salted_join
from trendmood.workspace import materialize, repartition_if_small

_PAIR_COLUMNS = "doc_id", "neighbour"


def near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a Jaccard similarity of at least ``percent``.

    Returns one row per input row with ``doc_id``, ``n_shingles`` (the shingle set size), ``component_id`` (the
    smallest id in the component) and ``kept`` (whether the document has that id). See :mod:`trendmood.llm.shingles`
    for how shingle sets are built.

    Texts that are null or have no words have an empty set and never match. There is no limit on text length. Rows
    with a null id are excluded. Rows that share an id are treated as one document, which can match on any of their texts.
    """
    docs = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), "text"
    )
    sketches = materialize(_compute_sketches(repartition_if_small(docs), width, forest))
    non_empty = sketches.filter("n_shingles > 0")
    unique_sketches = materialize(
        non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "labels")),
        )
    )
    representatives = unique_sketches.filter("copies > 1").selectExpr(
        "digest", "doc_id AS neighbour"
    )
    exact_pairs = salted_join(
        non_empty.select("doc_id", "digest"), representatives, ["digest"]
    ).select(*_PAIR_COLUMNS)

    candidates = materialize(forest.scan(unique_sketches, percent))
    crowded_members = candidates.filter("crowded_region IS NOT NULL").select(
        "doc_id", "depth", "crowded_region"
    )
    neighbours = (
        candidates.filter("neighbour IS NOT NULL")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("depth").alias("closeness"))
    )
    candidate_ids = (
        candidates.selectExpr("explode(array(doc_id, neighbour)) AS doc_id")
        .dropna()
        .distinct()
    )
    texts = materialize(
        docs.dropna().join(
            broadcast_if_small(materialize(candidate_ids)), "doc_id", "semi"
        )
    )
    verify_pairs = partial(_confirm, texts, percent, width)

    nearest_pairs = neighbours.groupBy("doc_id").agg(
        F.expr("max_by(neighbour, (closeness, neighbour)) AS neighbour")
    )
    initial_pairs = materialize(
        nearest_pairs.union(_pair_with_centres(crowded_members)).distinct()
    )
    components = find_connected_components(
        materialize(exact_pairs.union(verify_pairs(initial_pairs)))
    )

    pending = _filter_cross_group_pairs(neighbours.select(*_PAIR_COLUMNS), components)
    unresolved = _find_unresolved_documents(crowded_members, components)
    if not unresolved.isEmpty():
        pending = pending.union(
            _find_prefix_filter_candidates(
                texts.join(broadcast_if_small(unresolved), "doc_id"), percent, width
            )
        )
    pending = materialize(pending.subtract(initial_pairs))
    if not pending.isEmpty():
        components = find_connected_components(
            components.union(materialize(verify_pairs(pending)))
        )

    result = with_component_id(
        sketches.select("doc_id", "n_shingles"), components, "doc_id", "component_id"
    )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep one row with the smallest id per :func:`near_duplicates` component, plus all rows with a null id."""
    id_counts = (
        near_duplicates(docs, percent, width, forest).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1").drop("count"))
    passthrough = PassthroughColumns(docs, used=["doc_id"])
    rows = docs.select(passthrough.hidden)
    unique_rows = rows.filter("doc_id IS NOT NULL").join(
        broadcast_if_small(duplicate_ids), "doc_id", "anti"
    )
    result = unique_rows.unionByName(rows.filter("doc_id IS NULL"))
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        deduplicated = rows.join(
            broadcast_if_small(repeated_ids), "doc_id", "semi"
        ).dropDuplicates(["doc_id"])
        result = result.unionByName(deduplicated)
    return result.select(passthrough.restored)


def _compute_sketches(docs: DataFrame, width: int, forest: LSHForest) -> DataFrame:
    @releases_memory
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for texts in iter_text_chunks(batch["text"]):
                shingle_sets = hash_shingles(texts, width)
                labels = forest.labels(shingle_sets)
                yield pa.record_batch(
                    {
                        "doc_id": ids[: len(shingle_sets)],
                        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                        "digest": pa.array(
                            map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                        ),
                        "labels": ragged.to_list_array(
                            labels.ravel(),
                            np.arange(len(shingle_sets) + 1) * labels.shape[1],
                        ),
                    }
                )
                ids = ids[len(shingle_sets) :]

    return docs.mapInArrow(
        sketch_partition,
        "doc_id bigint, n_shingles bigint, digest binary, labels array<bigint>",
    )


def _confirm(texts: DataFrame, percent: int, width: int, pairs: DataFrame) -> DataFrame:
    """Filter materialized ``pairs`` by exact Jaccard similarity. Salting avoids skew from documents in many pairs."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(partial(shingle_set, width=width))

        def is_similar(text: pa.Scalar, other_text: pa.Scalar) -> bool:
            left = get_shingles(text.as_py())
            right = get_shingles(other_text.as_py())
            n_shared = len(left & right)
            return n_shared > 0 and 100 * n_shared >= percent * (
                len(left) + len(right) - n_shared
            )

        for batch in batches:
            yield batch.select(_PAIR_COLUMNS).filter(
                pa.array(
                    map(is_similar, batch["text"], batch["other_text"]), pa.bool_()
                )
            )

    texts = texts.withColumn("text", F.col("text").cast("binary"))
    with_left_text = salted_join(pairs, texts, ["doc_id"])
    with_both_texts = salted_join(
        with_left_text,
        texts.toDF("neighbour", "other_text"),
        ["neighbour"],
        counted=pairs,
    )
    return with_both_texts.mapInArrow(
        verify_partition, "doc_id bigint, neighbour bigint"
    )


def _pair_with_centres(crowded_members: DataFrame) -> DataFrame:
    """Pair each document with the most frequent centre among its crowded regions.

    A region's centre is the member with the greatest total leaf depth across trees, i.e. the one most similar to the
    others. Edited copies may all match the centre even when they are not similar enough to match each other.
    """
    with_centrality = crowded_members.withColumn(
        "centrality", F.sum("depth").over(Window.partitionBy("doc_id"))
    )
    centres = with_centrality.groupBy("crowded_region").agg(
        F.expr("max_by(doc_id, (centrality, doc_id)) AS centre")
    )
    members = salted_join(crowded_members, centres, ["crowded_region"]).filter(
        "doc_id != centre"
    )
    return members.groupBy("doc_id").agg(
        F.mode("centre", deterministic=True).alias("neighbour")
    )


def _filter_cross_group_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep pairs that span two components. Documents have few neighbours per tree, so neither join has a hot key."""
    labelled = with_component_id(
        with_component_id(pairs, components, "doc_id", "group"),
        components,
        "neighbour",
        "other_group",
    )
    return labelled.filter("group != other_group").select(*_PAIR_COLUMNS)


def _find_unresolved_documents(
    crowded_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for documents in crowded regions that span multiple components."""
    members = materialize(
        with_component_id(crowded_members.drop("depth"), components, "doc_id", "group")
    )
    regions = members.groupBy("crowded_region").agg(
        (F.min("group") != F.max("group")).alias("is_mixed")
    )
    unresolved = salted_join(
        members, regions.filter("is_mixed"), ["crowded_region"], "semi"
    )
    return materialize(unresolved.select("doc_id", "group").distinct())


def _find_prefix_filter_candidates(
    docs: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return cross-component candidate pairs from ``docs``, including all that meet the similarity threshold.

    Uses the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008. With shingles sorted by ascending frequency, the overlap of two documents is bounded by the number remaining
    from their first shared shingle onwards. A widely quoted passage therefore produces no candidates unless it makes
    up most of their text.
    """

    @F.arrow_udf("array<bigint>")
    def hash_shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in (
            hash_shingles(chunk, width)
            for texts in batches
            for chunk in iter_text_chunks(texts)
        ):
            yield ragged.to_list_array(
                np.concatenate(sets).view(np.int64),
                ragged.lengths_to_bounds(list(map(len, sets))),
            )

    def can_overlap(remaining: str, size: str, other_size: str) -> str:
        return f"{100 + percent}L * {remaining} >= {percent}L * ({size} + {other_size})"

    shingle_sets = materialize(
        docs.select("doc_id", "group", hash_shingles_udf("text").alias("shingles"))
    )
    shingles = shingle_sets.selectExpr(
        "doc_id", "group", "size(shingles) AS size", "shingles"
    )
    shingles = shingles.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.expr("min(group) != max(group) AS bridges")
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("n"), F.desc("shingle")
    )
    # The smaller document of a pair needs more remaining shingles, so it uses a shorter prefix, flagged by `leads`.
    prefixes = materialize(
        salted_join(shingles, shingle_stats.filter("bridges"), ["shingle"])
        .select(
            "shingle",
            "doc_id",
            "group",
            "size",
            F.row_number().over(frequency_window).alias("remaining"),
        )
        .filter(f"100L * remaining >= {percent}L * size")
        .withColumn("leads", F.expr(can_overlap("remaining", "size", "size")))
    )

    # Join documents in a shingle's dominant component only to those in other components, never to each other.
    by_group = prefixes.filter("leads").groupBy("shingle", "group")
    group_stats = by_group.agg(F.count("*").alias("n"), F.min("size").alias("size"))
    dominant = group_stats.groupBy("shingle").agg(
        F.expr("max_by(group, (n, group)) AS main"), F.min("size").alias("least")
    )
    entries = materialize(
        salted_join(prefixes, dominant, ["shingle"]).filter(
            can_overlap("remaining", "size", "least")
        )
    )
    minority_entries = entries.filter("group != main").selectExpr(
        "shingle",
        "explode(if(leads, array(true, false), array(true))) AS leads",
        *(
            f"{name} AS other_{name}"
            for name in ("doc_id", "group", "size", "remaining")
        ),
    )
    return (
        salted_join(entries, minority_entries, ["shingle", "leads"])
        .filter(
            f"group != other_group AND {can_overlap('least(remaining, other_remaining)', 'size', 'other_size')}"
        )
        .selectExpr(
            "greatest(doc_id, other_doc_id) AS doc_id",
            "least(doc_id, other_doc_id) AS neighbour",
        )
    )
