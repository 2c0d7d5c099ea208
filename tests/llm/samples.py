"""Small test datasets for the corpus operators. All texts, names and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "It's  DON'T we'll've\n\n\nend  ",
    "   leading,\r\ntrailing;\r\n\r\n",
    "Ünïcode ΟΔΟΣ İstanbul straße é ́x ﬁne Ａ１ ²½",
    "天气不好。😀👩‍👩‍👧 \U00020000 \x00\x1c\x85\xa0 　﻿�",
    "<s> </s> <unk> <0x0A> ▁marked▁▁ a<|endoftext|>b <|startoftext|>",
    "<|ENDOFTEXT|> Upper|Case<>",
    "aaaaaaa !!!!!!!!! 1234567890" + " " * 40 + "x",
]
# Column names that collide with those used by the operators, or that need quoting.
CONFLICTING_COLUMNS = (
    "result words word slot slots mentions risky gaps row_id content copy size start end origin digest vector "
    "neighbour group count carried_0 _salt _key a.b"
).split()

_SYLLABLES = "ba ren to mi sul ka der no vi pha lo gen tu sha wi mor".split()
_SHORT_WORDS = "the of and to in a is it for on".split()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_table(output_dir: Path, name: str, rows: list[tuple], schema: str) -> str:
    pq.write_table(_to_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def prose(rng: random.Random, n_words: int) -> str:
    words = [
        rng.choice(_SHORT_WORDS) if rng.random() < 0.35 else word
        for word in generate_words(rng, n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: symbol noise, all caps, a keyword list, or a repeated phrase."""
    words = generate_words(rng, n_words)
    return rng.choice(
        [
            " ".join(word + rng.choice(["~~~", "^^^^", "==="]) for word in words),
            "!!! ".join(words).upper(),
            " / ".join(words),
            " ".join(words[:3] * (n_words // 3)),
        ]
    )
