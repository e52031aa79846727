"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, assert_same_rows, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "...",
    "x",
    "Two words",
    "two  WORDS\n",
    "É é \u212a k İ i a\u00a0b \u2028 \x00 \x1c \x85 👶",
    "la " * 3000,
    "z" * 70_000,
]


def random_words(rng: Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name requires quoting."""
    return df.select(
        "*", *(lit("clutter").alias(name) for name in (*column_names, "a.b`c"))
    )


def write_corpus(data_dir: Path, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_reference_sql(query: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_reference_sql(query, data_dir)
    assert_same_rows(result_df.toArrow().select(range(expected.num_columns)), expected)
