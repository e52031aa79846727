"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    expr,
    sha2,
    size,
    sort_array,
)

from visitledger.llm import settings
from visitledger.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    build_training_order,
)
from visitledger.llm.decontamination import find_contamination
from visitledger.llm.jaccard_join import near_duplicate_components
from visitledger.llm.language_id import identify_languages, build_language_samples
from visitledger.llm.language_model import score_documents, train_language_model
from visitledger.llm.licenses import BASE_NOTICES, scan_licenses
from visitledger.llm.phrase_index import PhraseIndex
from visitledger.llm.pseudonyms import pseudonymize
from visitledger.llm.quality_ledger import (
    BASE_POLICY,
    apply_policy,
    build_ledger,
    fails_policy,
)
from visitledger.llm.token_counts import count_tokens
from visitledger.llm.url_filter import filter_urls, label_by_host_words, train_url_model
from visitledger.operators.staging import stage_and_clean_up


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _concat_distinct(values: Column) -> Column:
    """Return the distinct values as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return stage_and_clean_up(
        spark, lambda: score_documents(docs, train_language_model(docs))
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, plus the replacement count and the PII types found."""
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), settings.get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("findings").cast("bigint").alias("n_replaced"),
        _concat_distinct(col("findings.kind")).alias("kinds"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base notice positions, all licenses it mentions, and how restrictive they are."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_NOTICES))
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _concat_distinct(col("base.label")).alias("base_labels"),
        _concat_distinct(col("labels")).alias("labels"),
        "score",
        "license",
        "terms",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | Path | None = None
) -> DataFrame:
    """Count the tokens in each document using a SentencePiece vocabulary."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, model_path or settings.get_default_tokenizer_path()
    ).select("doc_id", "n_tokens")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = stage_and_clean_up(
        spark, lambda: find_contamination(PhraseIndex.build(docs), benchmark)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("items").cast("bigint").alias("n_items"),
        sha2(_concat_distinct(col("items")), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
        size("near_items").cast("bigint").alias("n_near_items"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to boosted trees trained to detect unwanted hosts' URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(label_by_host_words(pages, settings.UNWANTED_HOST_WORDS))
    return filter_urls(pages, model, settings.URL_RULES).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    is_held_out = expr("crc32(CAST(doc_id AS string)) % 3 <=> 1")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = identify_languages(
        docs, build_language_samples(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "phrase_length"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its verdicts under the base and current policies."""
    evaluated = apply_policy(build_ledger(read_table(spark, data_dir, "documents")))
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_policy(BASE_POLICY).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def plan_production_curriculum(docs: DataFrame) -> DataFrame:
    schedules = assign_schedules_round_robin(docs, settings.SOURCE_SCHEDULES)
    return plan_curriculum(
        docs, schedules, volume=settings.MIX_VOLUME, max_epochs=settings.MIX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, in order of first occurrence."""
    training_order = build_training_order(
        plan_production_curriculum(read_table(spark, data_dir, "documents")),
        keep_unused=True,
    )
    first_occurrences = training_order.filter("coalesce(epoch, 0) = 0")
    return first_occurrences.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents with word-trigram Jaccard similarity >= 0.9."""
    components = near_duplicate_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")
