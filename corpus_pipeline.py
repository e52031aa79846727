"""Pipeline that turns raw documents into an ordered training stream.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage except the last
preserves the input columns, including any extra ones. Empty input produces empty output.

The first stage drops null texts and texts with no letters, and the second deduplicates identical rows.
Documents are not dropped for having a null ID, language or source. Texts are never truncated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from visitledger.llm.batches import configure_arrow_batch_size
from visitledger.llm.curriculum import build_training_order
from visitledger.llm.decontamination import decontaminate
from visitledger.llm.jaccard_join import drop_near_duplicates
from visitledger.llm.language_id import filter_known_languages, build_language_samples
from visitledger.llm.pseudonyms import pseudonymize
from visitledger.llm.queries import plan_production_curriculum, read_table
from visitledger.llm.settings import get_pseudonym_key
from visitledger.operators.staging import stage_and_clean_up


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not match any of the corpus's labelled languages."""
    configure_arrow_batch_size(spark)
    return filter_known_languages(docs, build_language_samples(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and adjust ``n_chars``, if present, by the change in text length."""
    configure_arrow_batch_size(spark)
    pseudonymized_df = pseudonymize(
        docs.select(struct("*").alias("document"), "text"), get_pseudonym_key(spark)
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_delta = coalesce(length("text") - length("document.text"), lit(0))
        document = document.withField("n_chars", col("document.n_chars") + length_delta)
    return pseudonymized_df.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in training order, with ``size``, ``epoch`` and ``position``."""
    return build_training_order(
        plan_production_curriculum(docs).drop("source_size", "target", "taken")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("pseudonyms", replace_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Spark does not preserve row order when reading files back, so the final output is re-sorted by position.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_and_clean_up(spark, partial(apply_stage, spark, docs, sf_dir))
    return docs.orderBy("position", "doc_id", "source")
