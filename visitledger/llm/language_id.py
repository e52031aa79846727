"""Identifies each document's language as the one whose sample parses it into the fewest phrases."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    struct,
    substring,
    when,
    xxhash64,
)

from visitledger.llm.batches import map_text_to_struct, valid_utf8_text
from visitledger.llm.cross_parsing import count_phrases, build_transition_tables
from visitledger.llm.documents import with_struct_fields

UNDETERMINED = "und"

# A sample draws equally from at most this many excerpts, so that no single passage dominates.
_NUM_EXCERPTS = 500
_EXCERPT_CHARACTERS = 512
_MIN_SHARE_BYTES = 32

_RESULT_SCHEMA = "lang_pred string, score double, phrase_length double"

# Parsing needs little memory and is vectorized across texts, so larger batches are faster.
_SLICE_BYTES = 12 << 20

# A language that costs this many more bits than the best one is considered half as likely.
_BITS_PER_HALVING = 8.0


def normalize_letters(texts: pa.Array) -> list[bytes]:
    """Return lowercased UTF-8 texts, collapsing each run of anything but letters and accents to one space."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    return normalized.cast(pa.binary()).to_pylist()


def build_language_samples(
    labelled_docs: DataFrame, sample_bytes: int = 32_000, max_languages: int = 300
) -> dict[str, bytes]:
    """Build a text sample for each ``lang`` from short excerpts of many documents.

    Only ``text`` and ``lang`` are read, and they fully determine the sampling. Duplicate texts count once.
    Rows with a null language or no letters are ignored.

    Args:
        sample_bytes: Maximum sample size per language. Its automaton takes about 100 to 400 times as much memory.
        max_languages: Maximum number of languages. Exceeding it is an error, since every task holds all automata.
    """
    max_offset = greatest(length("text") - _EXCERPT_CHARACTERS, lit(0))
    sampled_excerpt = substring(
        "text",
        (pmod(xxhash64("text"), max_offset + 1) + 1).cast("int"),
        _EXCERPT_CHARACTERS,
    )
    fallback_excerpt = regexp_extract(
        "text", rf"(?s)\p{{L}}.{{0,{_EXCERPT_CHARACTERS - 1}}}", 0
    )
    excerpt = when(sampled_excerpt.rlike(r"\p{L}"), sampled_excerpt).otherwise(
        fallback_excerpt
    )
    # Bucket excerpts by hash and keep one per bucket, so no task holds an entire language.
    rows = (
        labelled_docs.select("lang", valid_utf8_text())
        .filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select("lang", xxhash64("text").alias("draw"), excerpt.alias("excerpt"))
        .groupBy("lang", pmod("draw", lit(_NUM_EXCERPTS)))
        .agg(F.min(struct("draw", "excerpt"))["excerpt"])
        .take(max_languages * _NUM_EXCERPTS + 1)
    )
    excerpts = defaultdict(list)
    for language, _, text in sorted(rows):
        excerpts[language].append(text)
    if len(excerpts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")

    def build_sample(texts: list[str]) -> bytes:
        bytes_per_excerpt = max(sample_bytes // len(texts), _MIN_SHARE_BYTES)
        return b" ".join(
            text[:bytes_per_excerpt] for text in normalize_letters(pa.array(texts))
        )[:sample_bytes]

    return {language: build_sample(texts) for language, texts in excerpts.items()}


def identify_languages(docs: DataFrame, samples: Mapping[str, bytes]) -> DataFrame:
    """Predict each document's language by parsing its entire ``text`` against every sample, without a shuffle.

    Each phrase costs the bits needed to encode an offset into the sample, which makes samples of different
    lengths comparable. Adds these columns, replacing any with the same name:

    - ``lang_pred``: the lowest-cost language, with ties broken by code point order;
    - ``score``: its likelihood normalized over all languages, from 0 to 1;
    - ``phrase_length``: its mean bytes per phrase, which is near 1 for text that resembles no sample.

    Rows are classified independently, so duplicates are preserved and empty input gives empty output. Null
    texts, texts without letters, and all texts when there are no samples get ``und`` with both metrics at 0.
    """
    languages = sorted(samples)
    if not languages:
        return docs.withColumns(
            {
                "lang_pred": lit(UNDETERMINED),
                "score": lit(0.0),
                "phrase_length": lit(0.0),
            }
        )
    tables = docs.sparkSession.sparkContext.broadcast(
        build_transition_tables([samples[name] for name in languages])
    )
    bits_per_phrase = np.log2([256 + len(samples[name]) for name in languages])

    def classify_batch(texts: pa.Array) -> Iterator[tuple]:
        normalized = normalize_letters(texts)
        phrase_counts = count_phrases(normalized, *tables.value)
        bits = phrase_counts * bits_per_phrase
        scores = 1 / np.exp2(
            (bits.min(axis=1, keepdims=True) - bits) / _BITS_PER_HALVING
        ).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_pylist()
        for row, best_index in enumerate(bits.argmin(axis=1)):
            if has_letter[row]:
                yield languages[best_index], scores[row], len(
                    normalized[row]
                ) / phrase_counts[row, best_index]
            else:
                yield UNDETERMINED, 0.0, 0.0

    return with_struct_fields(
        docs, map_text_to_struct(_RESULT_SCHEMA, lambda: classify_batch, _SLICE_BYTES)
    )


def filter_known_languages(
    docs: DataFrame,
    samples: Mapping[str, bytes],
    min_score: float = 0.5,
    min_phrase_length: float = 2.0,
) -> DataFrame:
    """Return the documents confidently identified as one of the sampled languages, unchanged.

    If there are no samples to compare against, all documents containing a letter are kept.
    """
    if not samples:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select(struct("*").alias("document"), "text"), samples
    )
    is_confident = (col("score") >= min_score) & (
        col("phrase_length") >= min_phrase_length
    )
    return predictions.filter(is_confident & (col("lang_pred") != UNDETERMINED)).select(
        "document.*"
    )
