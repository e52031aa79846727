"""Helpers for adding columns to and dropping rows from document DataFrames with arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, inline, xxhash64

from visitledger.functions.columns import quoted_col
from visitledger.operators.joins import fits_broadcast
from visitledger.operators.sieve import BloomFilter


def row_key() -> Column:
    """Return a hash key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return xxhash64("doc_id", "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same name.

    The struct is evaluated once per row, even if a later filter references its fields.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted_col(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` is in ``keys``, a materialized single-column DataFrame.

    If ``keys`` is too large to broadcast, a Bloom filter limits the shuffle to documents that may match.
    """
    key_col = unique_column_name(docs, "row_key")
    keyed_docs = docs.withColumn(key_col, row_key())
    keys = keys.toDF(key_col)
    if fits_broadcast(keys):
        return keyed_docs.join(broadcast(keys), key_col, "left_anti").drop(key_col)
    bloom_filter = BloomFilter(keys, [key_col])
    return (
        bloom_filter.stopped(keyed_docs)
        .unionByName(bloom_filter.passed(keyed_docs).join(keys, key_col, "left_anti"))
        .drop(key_col)
    )
