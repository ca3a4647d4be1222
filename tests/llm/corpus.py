"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS ",
    "no break　spaces   here\x1c \x85 x",
    "É é İ 한글 😀 emoji\r\nand \x00 nul",
    "﻿it's we'll  they'RE <|endoftext|> 12345 !!  \n\n  end  ",
    "a" * 30_000,
    "twice the same row",
    "twice the same row",
]
# Names that the operators use for their own intermediate or result columns.
CONFLICTING_COLUMNS = (
    "row",
    "rest",
    "size",
    "count",
    "group",
    "key",
    "tile",
    "lines",
    "words",
    "spans",
    "ids",
    "KEPT",
    "copies",
    "mass",
    "fingerprint",
    "digest",
    "rank",
    "part",
    "_salt",
    "a.b",
    "tick`",
)


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words with Zipf-like frequencies, three sentences per line."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    words = [
        "w" + "".join(chr(97 + int(digit)) for digit in str(word_id))
        for word_id in word_ids
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    """Build a multi-partition documents DataFrame with conflicting extra columns. Default ``ids`` start at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources or ["web"] * len(texts), pa.string()),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).coalesce(3)
    )


def collect_by_doc_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by ``doc_id``, nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
