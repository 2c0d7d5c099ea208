"""Pipeline that converts raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves its input columns. The pipeline runs hundreds of Spark jobs, so each stage releases the driver memory
left over from its own jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm import byte_bpe
from trendmood.llm.frames import PassthroughColumns, coalesce_scan
from trendmood.llm.near_dedup import drop_near_duplicates
from trendmood.llm.quality import score_quality, train_quality_model
from trendmood.llm.queries import BYTE_VOCABULARY, read, plan_training_mix
from trendmood.llm.sanitization import sanitize
from trendmood.memory import releasing_memory
from trendmood.settings import limit_arrow_batches
from trendmood.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``docs`` and filter out rejected documents, including null and empty texts."""
    limit_arrow_batches(spark)
    passthrough = PassthroughColumns(docs, used=["doc_id", "text"])
    input_df = docs.select(passthrough.hidden)
    with releasing_memory(spark):
        return (
            score_quality(input_df, train_quality_model(input_df))
            .filter("kept")
            .select(passthrough.restored)
        )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents and duplicate rows. Rows with no words or no id are always kept."""
    limit_arrow_batches(spark)
    with releasing_memory(spark):
        return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII from ``text`` and recompute ``n_chars`` where the text changed. No rows are dropped."""
    passthrough = PassthroughColumns(docs, used=["text", "n_chars"])
    is_unchanged = F.col("sanitized_text").eqNullSafe(F.col("text"))
    column_updates = {"text": F.col("sanitized_text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length("sanitized_text")
        )
    with releasing_memory(spark):
        return (
            sanitize(docs.select(passthrough.hidden))
            .withColumns(column_updates)
            .select(passthrough.restored)
        )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents into shuffled shards.

    Each document appears at most twice and keeps its original id. Documents with no words are excluded.
    """
    passthrough = PassthroughColumns(docs, used=["doc_id", "source", "text"])
    with releasing_memory(spark):
        return (
            plan_training_mix(docs.select(passthrough.hidden), whole_documents=True)
            .documents()
            .select(passthrough.restored)
        )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ``ids``, and add ``n_tokens`` and the SHA-256 hash of the decoded ids."""
    limit_arrow_batches(spark)
    with releasing_memory(spark):
        return _encode_documents(docs, byte_bpe.ByteVocabulary.load(BYTE_VOCABULARY))


def _encode_documents(
    docs: DataFrame, vocabulary: byte_bpe.ByteVocabulary
) -> DataFrame:
    return byte_bpe.encode(coalesce_scan(docs), vocabulary).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "decoded_sha256": F.sha2(byte_bpe.decode(F.col("ids"), vocabulary), 256),
        }
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("pii", remove_personal_data),
    ("mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
