"""Predefined queries that run each operator on a full table from a data directory and return row-level results.

Each query takes ``(spark, data_dir)``. Where the result can be expressed in DuckDB SQL, a reference query follows it.
The reference queries expect views named after the tables and are not optimized for scale.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm import byte_bpe
from trendmood.llm.embedding_dedup import embedding_duplicates
from trendmood.llm.frames import coalesce_scan
from trendmood.llm.mixing import MixPlan, plan_mix, repeating_weights
from trendmood.llm.near_dedup import near_duplicates
from trendmood.llm.personal_data import BASE_DETECTORS
from trendmood.llm.quality import score_quality, train_quality_model
from trendmood.llm.sanitization import sanitize
from trendmood.llm.token_counts import WholeTokens, count_tokens
from trendmood.llm.token_store import read_token_store, write_token_store
from trendmood.llm.tokenization import load_tokenizer, tokenize
from trendmood.llm.url_filter import ALLOW, BLOCK, classify_urls
from trendmood.llm.vector_search import ApproximationFile, to_fixed_point
from trendmood.settings import limit_arrow_batches
from trendmood.sources.tables import table_path
from trendmood.workspace import get_output_folder, repartition_if_small

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
END_ID = 2
URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
QUERY_STRIDE = 100


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, table))


def plan_training_mix(docs: DataFrame, whole_documents: bool = False) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with source weights cycling 3, 1, 2 and at most two epochs per source."""
    return plan_mix(docs, repeating_weights([3, 1, 2]), 1.5, 2, whole_documents)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts per base detector, a hash of those spans, all spans and the sanitized text."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return sanitize(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        "sanitized_text",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, using a classifier trained on the same corpus."""
    docs = _read_texts(spark, data_dir)
    return score_quality(docs, train_quality_model(docs)).drop("text")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its token IDs and decoded text."""
    vocabulary = byte_bpe.ByteVocabulary.load(BYTE_VOCABULARY)
    return byte_bpe.encode(
        coalesce_scan(_read_texts(spark, data_dir)), vocabulary, with_bytes=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict."""
    return classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


# Covers rule-based verdicts only: the verdict is null when no rule matches.
URL_RULES_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count (same label, cosine similarity >= 0.98), duplicate group and keep flag."""
    return embedding_duplicates(read(spark, data_dir, "embeddings"))


EMBEDDING_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached r GROUP BY vec_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group (Jaccard similarity >= 0.75) and keep flag."""
    return near_duplicates(_read_texts(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT s.doc_id, s.other FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = s.other
    WHERE 100 * s.n >= 75 * (a.n + b.n - s.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count, SentencePiece token count and whether it exceeds the context window."""
    return count_tokens(
        repartition_if_small(_read_texts(spark, data_dir)),
        WholeTokens.prove(PIECE_VOCABULARY),
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and token ID checksum."""
    tokenizer = load_tokenizer(WORD_VOCABULARY)
    path = f"{get_output_folder(spark)}/tokens"
    write_token_store(
        tokenize(repartition_if_small(_read_texts(spark, data_dir)), tokenizer, END_ID),
        path,
        tokenizer.get_vocab_size(),
    )
    stored_docs = read_token_store(spark, path, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by integer inner product for every 100th vector ID, excluding self-matches."""
    index = ApproximationFile.build(to_fixed_point(read(spark, data_dir, "embeddings")))
    return index.search(index.rows.filter(F.col("vec_id") % QUERY_STRIDE == 0))


NEAREST_VECTORS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the word count it adds to the training mix."""
    return plan_training_mix(read(spark, data_dir, "documents")).usage()
