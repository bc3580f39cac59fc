"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import os
import random
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.comparing import collect_dicts

Texts = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "lines score size count row shard start bucket first page site label metadata fingerprint _salt".split()


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(num_words))


EDGE_CASE_TEXTS: Texts = [
    (-(2**63), generate_text("least id", 30)),
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "ONE"),
    (6, "Ünï cödé 日本語 🙂 no-break é ́x\x00nul <|endoftext|> It's 12,5% İΣ"),
    (7, generate_text("repeated row", 70)),
    (7, generate_text("repeated row", 70)),
    (None, generate_text("repeated row", 70)),
    (None, None),
    (8, generate_text("very long", 60_000)),
    (9, "x" * 3000),
    (2**63 - 1, generate_text("repeated row", 70)),
]


def documents(spark: SparkSession, texts: Texts, num_partitions: int = 2) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in :data:`CONFLICTING_COLUMN_NAMES`."""
    df = make_dataframe(spark, texts, "doc_id bigint, text string").coalesce(
        num_partitions
    )
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark can read it without Python workers."""
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    return spark.createDataFrame(
        empty_table.from_pylist(
            [dict(zip(empty_table.column_names, row)) for row in rows],
            empty_table.schema,
        )
    )


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def read_sample_texts(data_dir: str) -> Texts:
    return read_sample_rows(data_dir, "documents", "doc_id", "text")


def to_sorted_tuples(rows: DataFrame | list[tuple]) -> list[tuple]:
    return sorted(
        (
            [tuple(row.values()) for row in collect_dicts(rows)]
            if isinstance(rows, DataFrame)
            else rows
        ),
        key=repr,
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = split_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return [
        *_tokenizer(tokenizer_path(name))
        .encode(text or "", add_special_tokens=False)
        .ids,
        2,
    ]
