"""Test decontamination and compare phrase search with a brute-force scan. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import random_words, create_texts_df, with_conflicting_columns
from tests.support import create_df, collect_sorted_tuples
from visitledger.llm.decontamination import decontaminate, find_contamination
from visitledger.llm.phrase_index import PhraseIndex

DOCS_SCHEMA = "doc_id bigint, text string"
BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the nine moons of Quor rises first in a leap year"


def test_reloaded_index_finds_exact_and_near_matches(spark, tmp_path):
    rng, slop = Random(1), 2
    docs = [
        random_words(rng, size, vocabulary=9)
        for size in (0, 1, 2, 31, 32, 33, 200, 500)
    ]
    phrases = [
        random_words(rng, size, vocabulary=10) for size in (1, 2, 3, 4, 6) * 4
    ] + [docs[-1][28:38], []]
    word_counts = Counter(word for words in docs for word in words)
    expected = []
    for phrase_id, phrase in enumerate(phrases[:-1]):
        anchor = min(range(len(phrase)), key=lambda offset: word_counts[phrase[offset]])
        for doc_id, words in enumerate(docs):
            positions = {
                word: [pos for pos, doc_word in enumerate(words) if doc_word == word]
                for word in phrase
            }
            for start in (pos - anchor for pos in positions[phrase[anchor]]):
                distances_per_word = (
                    [abs(pos - start - offset) for pos in positions[word]]
                    for offset, word in enumerate(phrase)
                )
                if (
                    shift := max(
                        min(distances, default=slop + 1)
                        for distances in distances_per_word
                    )
                ) <= slop:
                    expected.append((phrase_id, doc_id, start, shift))

    PhraseIndex.build(
        create_texts_df(spark, list(map(" ".join, docs))), str(tmp_path / "index")
    )
    index = PhraseIndex(spark.read.parquet(str(tmp_path / "index")))
    matches_df = index.search(
        create_df(
            spark, list(enumerate(phrases)), "phrase_id bigint, words array<string>"
        ),
        slop,
    )
    joined_df = matches_df.join(index.documents(), "document")
    assert (
        collect_sorted_tuples(joined_df.select("phrase_id", "doc_id", "start", "shift"))
        == expected
    )


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    split_question_rows = [
        (1, "Which of the nine moons of"),
        (1, "a b c d e f Quor rises first in a leap year"),
    ]
    reworded_row = (2, QUESTION.replace("moons", "pale moons"))
    docs = create_df(
        spark,
        [
            *split_question_rows,
            reworded_row,
            (None, QUESTION.upper() + "?"),
            (3, "so, ho"),
            (3, "so, ho"),
        ],
        DOCS_SCHEMA,
    )
    benchmark_df = create_df(
        spark, [(5, QUESTION), (5, QUESTION), (None, "ho"), (6, None)], BENCHMARK_SCHEMA
    )
    contamination_df = find_contamination(
        PhraseIndex.build(with_conflicting_columns(docs, "position")),
        with_conflicting_columns(benchmark_df, "words"),
    )
    assert collect_sorted_tuples(contamination_df) == [
        (1, 6, [], [], []),
        (1, 13, [], [], []),
        (2, 14, [], [], [5]),
        (3, 2, [1], [], []),
        (3, 2, [1], [], []),
        (None, 13, list(range(13)), [5], [5]),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_drops_only_contaminated_rows(spark):
    clean_rows = [
        (1, "Which of the nine moons of Quor rises first"),
        (2, None),
        (2, None),
        (None, ""),
    ]
    rows = [
        *clean_rows,
        (1, f"Quiz: {QUESTION}"),
        (None, "filler " * 50_000 + QUESTION),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "row_key", "document", "term"
    )
    decontaminated_df = decontaminate(
        docs, create_df(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    )
    assert (
        decontaminated_df.columns == docs.columns
        and collect_sorted_tuples(decontaminated_df.select("doc_id", "text"))
        == clean_rows
    )
