"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key _key _KEY_ size words count row col score node tree position _position _range _source"
    " _plan owner spans shard copies host a.b"
).split()


def generate_text(seed: int, num_words: int, words_per_line: int = 40) -> str:
    """Generate random sentences and paragraphs. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    return "".join(
        f"w{rng.randrange(5000)}"
        + (".\n" if i % words_per_line == 0 else ". " if i % 10 == 0 else " ")
        for i in range(1, num_words + 1)
    ).rstrip()


EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\n", "a"),
    (4, generate_text(4, 30), "b"),
    (4, generate_text(4, 30), "b"),
    (5, generate_text(4, 30), None),
    (6, generate_text(6, 30), "a"),
    (6, generate_text(7, 30), "a"),
    (None, generate_text(8, 30), "b"),
    (2**62 + 1, "Één 😀 İΣ x y\x1cz", "é"),
    (-7, generate_text(9, 40_000), "b"),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a single-source documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "s") for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("kept").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty and long texts, duplicate IDs and rows, and conflicting columns."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS))


def read_parquet_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()
