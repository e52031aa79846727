"""Detects benchmark contamination in training documents by n-gram overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from visitledger.llm.documents import row_key, drop_rows_by_key
from visitledger.llm.phrase_index import PhraseIndex
from visitledger.llm.text import extract_normalized_words, let, text_or_empty
from visitledger.operators.joins import lookup_join
from visitledger.operators.staging import stage, stage_and_clean_up


def extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``item_id``, ``phrase_id`` and ``words`` for each word n-gram. A shorter item yields one n-gram."""

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - (ngram_size - 1), lit(1)))
        return transform(starts, lambda start: F.slice(words, start, ngram_size))

    ngrams = benchmark.select(
        "item_id",
        explode(let(extract_normalized_words(text_or_empty()), build_ngrams)).alias(
            "words"
        ),
    )
    return stage(
        ngrams.filter("size(words) > 0").withColumn("phrase_id", xxhash64("words"))
    )


def _search_ngrams(index: PhraseIndex, ngrams: DataFrame, slop: int) -> DataFrame:
    return index.search(ngrams.select("phrase_id", "words").distinct(), slop)


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, ngram_size: int = 10, slop: int = 2
) -> DataFrame:
    """Match an indexed corpus against all benchmark items, given as ``item_id`` and ``text``.

    For every indexed row, returns ``doc_id``, ``n_words`` and:

    - ``hit_words``: the sorted positions of the words covered by an exact n-gram match;
    - ``items``: the sorted ids of the items that those n-grams belong to;
    - ``near_items``: the same for n-grams whose words all occur within ``slop`` of their expected positions.

    Rows with null or duplicate ids each get their own result. Null and empty texts have no words, in either
    input. Duplicate items count once, and an item with a null id contributes to ``hit_words`` but is not
    listed. An empty benchmark matches nothing, an empty corpus gives no rows, and extra columns are ignored.
    """
    ngrams = extract_benchmark_ngrams(benchmark, ngram_size)
    matches = stage(_search_ngrams(index, ngrams, slop))
    matched_words = (
        matches.filter("shift = 0")
        .selectExpr("document", "explode(sequence(start, start + length - 1)) AS word")
        .groupBy("document")
        .agg(sort_array(collect_set("word")).alias("hit_words"))
    )
    item_lookup = ngrams.select("phrase_id", "item_id").distinct()
    matched_items = (
        lookup_join(matches, item_lookup, ["phrase_id"], "inner")
        .groupBy("document")
        .agg(
            expr("sort_array(collect_set(item_id) FILTER (WHERE shift = 0)) AS items"),
            expr("sort_array(collect_set(item_id)) AS near_items"),
        )
    )
    array_cols = [
        coalesce(name, array()).alias(name)
        for name in ("hit_words", "items", "near_items")
    ]
    joined = (
        index.documents()
        .join(matched_words, "document", "left")
        .join(matched_items, "document", "left")
    )
    return joined.select("doc_id", "n_words", *array_cols)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. See ``find_contamination`` for edge cases."""

    def find_contaminated_keys() -> DataFrame:
        index = PhraseIndex.build(docs.select(row_key().alias("doc_id"), "text"))
        matched = (
            _search_ngrams(index, extract_benchmark_ngrams(benchmark, ngram_size), slop)
            .select("document")
            .distinct()
        )
        return index.documents().join(matched, "document").select("doc_id").distinct()

    return drop_rows_by_key(
        docs, stage_and_clean_up(docs.sparkSession, find_contaminated_keys)
    )
