"""On-disk storage for token ids, Huffman-encoded using corpus-wide token frequencies.

A store is a directory with two Parquet tables, so it is committed like any other output and works on any file system:

- ``code`` has a single row: ``lengths`` (the code length of each token id, one byte each) and ``block_ids``.
- ``documents`` is partitioned by ``shard`` and sorted by ``doc_id`` within and across shards. Each row holds ``start``
  (the document's global token offset), ``n_tokens``, the encoded ``bits``, and the ``checkpoints`` of its blocks.

See :class:`trendmood.llm.huffman.HuffmanCode` for the bit format.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.llm import ragged
from trendmood.llm.huffman import HuffmanCode, compute_code_lengths
from trendmood.llm.tokenization import token_id_dtype
from trendmood.operators.ordered import with_running_sum
from trendmood.sources import folders
from trendmood.workspace import materialize, scratch_scope

_CODE_SCHEMA = "lengths binary, block_ids int"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, checkpoints array<bigint>, bits binary, shard int"
_CHUNK_IDS = 2**19


def write_token_store(
    tokens: DataFrame,
    path: str,
    vocabulary_size: int,
    n_shards: int | None = None,
    max_code_bits: int = 20,
    block_ids: int = 256,
) -> None:
    """Atomically write ``doc_id`` and ``ids`` to the new directory ``path``.

    ``ids`` is either an array of integers below ``vocabulary_size`` or the packed output of ``tokenization.tokenize``.
    Null ``ids`` are stored as empty, and documents may have any length. Rows with a null ``doc_id`` cannot be ordered
    and are dropped. Rows with a duplicate ``doc_id`` are all kept, ordered by their encoded bits. Shards hold roughly
    equal token counts, with one shard per shuffle partition by default. Token ids are shuffled only in encoded form.
    """
    spark = tokens.sparkSession
    packed_type = token_id_dtype(vocabulary_size)
    packed = tokens.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), _packed_ids(tokens, packed_type).alias("ids")
    )
    with scratch_scope(spark), folders.staged(spark, path.rstrip("/")) as staging:
        packed = materialize(
            packed.selectExpr(
                "*", f"length(ids) DIV {np.dtype(packed_type).itemsize} AS n_tokens"
            )
        )
        code = HuffmanCode(
            compute_code_lengths(_count_ids(packed, vocabulary_size), max_code_bits),
            block_ids,
        )
        first_ids, first_starts = _shard_bounds(
            packed, n_shards or settings.shuffle_partitions(spark)
        )

        encoded = packed.mapInArrow(
            partial(_encode_batches, code, packed_type, first_ids, first_starts),
            _DOCUMENTS_SCHEMA,
        )
        window = (
            Window.partitionBy("shard")
            .orderBy("doc_id", "bits")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        start = F.col("start") + F.sum("n_tokens").over(window) - F.col("n_tokens")
        sharded = encoded.repartitionById(max(len(first_ids), 1), "shard").withColumn(
            "start", start
        )
        sharded.sortWithinPartitions("shard", "doc_id", "bits").write.parquet(
            f"{staging}/documents", partitionBy="shard"
        )
        code_columns = F.lit(code.lengths.tobytes()).alias("lengths"), F.lit(
            block_ids
        ).alias("block_ids")
        spark.range(0, 1, numPartitions=1).select(*code_columns).write.parquet(
            f"{staging}/code"
        )


def read_token_store(
    spark: SparkSession,
    path: str,
    first: int = 0,
    end: int = 2**62,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document in a store.

    Documents are sliced to the token offset range [``first``, ``end``), and only the blocks that overlap it
    are decoded. With ``as_bytes``, ``ids`` holds little-endian unsigned 32-bit integers instead of an array.
    """
    lengths, block_ids = spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").first()
    code = HuffmanCode(np.frombuffer(lengths, np.uint8), block_ids)
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    return documents.filter(
        f"start < {end} AND start + greatest(n_tokens, 1) > {first}"
    ).mapInArrow(
        partial(_decode_batches, code, first, end, as_bytes),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}",
    )


def _packed_ids(tokens: DataFrame, packed_type: str) -> Column:
    @F.arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        ids, bounds = ragged.from_list_array(
            id_lists.cast(pa.list_(pa.from_numpy_dtype(packed_type)))
        )
        return ragged.to_binary_array(ids.astype(packed_type, casting="safe"), bounds)

    return (
        F.coalesce("ids", F.lit(b""))
        if dict(tokens.dtypes)["ids"] == "binary"
        else pack("ids")
    )


def _count_ids(packed: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count occurrences of each token id. Tasks pre-aggregate, and the driver collects at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            ids = ragged.from_binary_array(
                batch["ids"], token_id_dtype(vocabulary_size)
            )[0]
            for start in range(0, len(ids), _CHUNK_IDS):
                counts += np.bincount(
                    ids[start : start + _CHUNK_IDS], minlength=vocabulary_size
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        packed.select("ids")
        .mapInArrow(count_partition, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _shard_bounds(packed: DataFrame, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``doc_id`` and the starting token offset of each shard."""
    sizes = packed.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"))
    tokens_per_shard = math.ceil(
        ((packed.agg(F.sum("n_tokens")).first()[0] or 0) + 1) / n_shards
    )
    starts = with_running_sum(sizes, "end", F.col("n_tokens"), ["doc_id"]).selectExpr(
        "doc_id", "end - n_tokens AS start"
    )
    shards = starts.groupBy(F.expr(f"start DIV {tokens_per_shard}").alias("shard")).min(
        "doc_id", "start"
    )
    _, first_ids, first_starts = shards.toArrow().sort_by("shard").columns
    return first_ids.to_numpy(), first_starts.to_numpy()


def _encode_batches(
    code: HuffmanCode,
    packed_type: str,
    first_ids: np.ndarray,
    first_starts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode documents as store rows. At this stage, ``start`` is the offset of the shard, not of the document."""
    for batch in batches:
        for chunk in ragged.chunk_by_weight(batch["n_tokens"].to_numpy(), _CHUNK_IDS):
            rows = batch[chunk]
            data, bounds, checkpoints = code.encode(
                *ragged.from_binary_array(rows["ids"], packed_type)
            )
            n_blocks = code.n_blocks(rows["n_tokens"].to_numpy())
            shards = (
                np.searchsorted(first_ids, rows["doc_id"].to_numpy(), side="right") - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "start": first_starts[shards],
                    "n_tokens": rows["n_tokens"],
                    "checkpoints": ragged.to_list_array(
                        checkpoints, ragged.lengths_to_bounds(n_blocks)
                    ),
                    "bits": ragged.to_binary_array(data, bounds),
                    "shard": shards.astype(np.int32),
                }
            )


def _decode_batches(
    code: HuffmanCode,
    first: int,
    end: int,
    as_bytes: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ragged.chunk_by_weight(
            batch["n_tokens"].to_numpy() + code.block_ids, _CHUNK_IDS
        ):
            rows = batch[chunk]
            starts = rows["start"].to_numpy()
            ends = np.minimum(starts + rows["n_tokens"].to_numpy(), end)
            data, byte_bounds = ragged.from_binary_array(rows["bits"])
            checkpoints, block_bounds = ragged.from_list_array(rows["checkpoints"])

            doc_idx = ragged.parent_indices(block_bounds)
            block_starts = (
                starts[doc_idx]
                + (np.arange(len(doc_idx)) - block_bounds[doc_idx]) * code.block_ids
            )
            n_ids = np.minimum(ends[doc_idx] - block_starts, code.block_ids)
            n_skipped = np.maximum(first - block_starts, 0)
            in_range = n_ids > n_skipped
            ids = code.decode(
                data,
                (8 * byte_bounds[doc_idx] + checkpoints)[in_range],
                n_ids[in_range],
            )
            if n_skipped.any():
                ids = ids[
                    ragged.concat_ranges(block_starts[in_range], n_ids[in_range])
                    >= first
                ]

            starts = np.maximum(starts, first)
            bounds = ragged.lengths_to_bounds(ends - starts)
            ids = (
                ragged.to_binary_array(ids.astype("<u4"), bounds)
                if as_bytes
                else ragged.to_list_array(ids, bounds)
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "start": starts,
                    "n_tokens": ends - starts,
                    "ids": ids,
                }
            )
