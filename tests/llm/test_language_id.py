from __future__ import annotations

from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import (
    create_df,
    collect_dicts,
    get_sample_dir,
    collect_sorted_tuples,
)
from visitledger.llm.cross_parsing import count_phrases, build_transition_tables
from visitledger.llm.language_id import (
    identify_languages,
    filter_known_languages,
    build_language_samples,
)
from visitledger.llm.queries import document_languages, read_table

# Synthetic training texts.
LABELLED_TEXTS = [
    ("en", "The cat sat on the mat and looked at the rain."),
    ("ru", "Кошка сидела на ковре и смотрела на дождь."),
    ("zz", "Кошка сидела на ковре и смотрела на дождь."),
    ("xx", "12345"),
    ("yy", None),
    (None, "unlabelled"),
]


def count_phrases_brute_force(text: bytes, sample: bytes) -> int:
    start = count = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        start, count = end, count + 1
    return count


@pytest.mark.parametrize("number_of_texts", [1, 60])
def test_phrase_counts_match_greedy_longest_match_parsing(number_of_texts):
    rng = Random(1)
    samples = [
        bytes(rng.choices(b"abc", k=300)),
        bytes(rng.choices(b"ab", k=50)),
        b"aaaa",
        b"d",
        b"",
    ]
    texts = [
        bytes(rng.choices(b"aaabbbcd", k=rng.randint(0, 200)))
        for _ in range(number_of_texts)
    ] + samples
    expected = [
        [count_phrases_brute_force(text, sample) for sample in samples]
        for text in texts
    ]
    assert count_phrases(texts, *build_transition_tables(samples)).tolist() == expected


def test_held_out_accuracy(spark):
    data_dir = get_sample_dir("sf0.01")
    true_labels = dict(
        collect_sorted_tuples(
            run_reference_sql("SELECT doc_id, lang FROM documents", data_dir)
        )
    )
    rows = collect_dicts(document_languages(spark, data_dir))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 3 == 1)
        and 0 <= row["score"] <= 1
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(true_labels) and sum(is_correct) >= 0.97 * len(is_correct)


def test_samples_are_independent_of_ids_duplicates_and_partitioning(spark):
    docs = read_table(spark, get_sample_dir("sf0.001"), "documents")
    shuffled_df = docs.union(docs).withColumn("doc_id", lit(None)).repartition(3)
    samples = build_language_samples(docs, sample_bytes=1000)
    assert (
        samples == build_language_samples(shuffled_df, sample_bytes=1000)
        and max(map(len, samples.values())) <= 1000
    )
    with pytest.raises(ValueError, match="more than 2"):
        build_language_samples(docs, max_languages=2)


def test_handles_edge_case_texts_and_ties(spark):
    samples = build_language_samples(
        create_df(spark, LABELLED_TEXTS, "lang string, text string")
    )
    texts = [
        "THE RAIN, the cat",
        "the cat " + "кошка " * 50_000,
        "猫が雨を見た",
        *EDGE_CASE_TEXTS[:4],
    ]
    docs = with_conflicting_columns(create_texts_df(spark, texts), "score", "document")
    predictions = collect_sorted_tuples(
        identify_languages(docs, samples).select(
            "doc_id", "lang_pred", F.round("score", 1)
        )
    )
    assert list(samples) == ["en", "ru", "zz"]
    assert predictions[:2] == [(0, "en", 1.0), (1, "ru", 0.5)] and {
        row[1:] for row in predictions[3:]
    } == {("und", 0)}
    assert collect_sorted_tuples(
        identify_languages(docs, {}).select("lang_pred").distinct()
    ) == [("und",)]

    filtered_df = filter_known_languages(docs.union(docs), samples)
    assert filtered_df.columns == docs.columns and collect_sorted_tuples(
        filtered_df.select("doc_id")
    ) == [(0,), (0,), (1,), (1,)]
    assert collect_sorted_tuples(filter_known_languages(docs, {}).select("doc_id")) == [
        (0,),
        (1,),
        (2,),
    ]
