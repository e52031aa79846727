"""Test the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    random_words,
    split_on_whitespace,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_tuples
from visitledger.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from visitledger.llm.shingles import SizeBands


def shingles(text: str | None, length: int) -> frozenset:
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - length + 1, bool(words)))
    return frozenset(tuple(words[start : start + length]) for start in starts)


def generate_near_duplicates(
    rng: Random, shingle_length: int, vocabulary: int
) -> list[str]:
    """Generate texts of varying length and mutate them repeatedly so many pairs fall near the similarity threshold."""
    texts = []
    for size in [1, 2, 4, 5, 8, 9, 10, 13, 18, 19, 27, 30, 42, 60, 95, 150, 400]:
        variants = [random_words(rng, size * shingle_length, vocabulary)]
        for _ in range(24):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + size // 25)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 2)] = random_words(
                    rng, rng.randint(0, 2), vocabulary
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return texts


@pytest.mark.parametrize(
    ("length", "threshold", "vocabulary"),
    [(1, "0.9", 900), (5, "0.8", 5000), (2, "0.5", 6)],
)
def test_links_and_components_match_brute_force(spark, length, threshold, vocabulary):
    rng = Random(length)
    texts = EDGE_CASE_TEXTS * 2 + generate_near_duplicates(rng, length, vocabulary)
    rng.shuffle(texts)
    shingle_sets = [shingles(text, length) for text in texts]
    min_similarity = Fraction(threshold)
    expected_links, component_ids = {}, list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if not a.isdisjoint(b) and len(a & b) >= min_similarity * len(a | b):
            expected_links[frozenset([a, b])] = len(a & b) / len(a | b)
            min_label, max_label = sorted([component_ids[i], component_ids[j]])
            component_ids = (
                [min_label if label == max_label else label for label in component_ids]
                if min_label != max_label
                else component_ids
            )

    join = JaccardJoin(create_texts_df(spark, texts), length, float(threshold))
    shingles_by_fingerprint = {
        fingerprint: shingle_sets[doc_id]
        for doc_id, fingerprint in collect_sorted_tuples(
            join.members().select("doc_id", "fingerprint")
        )
    }
    actual_links = [
        (
            frozenset([shingles_by_fingerprint[left], shingles_by_fingerprint[right]]),
            similarity,
        )
        for left, right, similarity in collect_sorted_tuples(join.links())
    ]
    assert len(actual_links) == len(dict(actual_links)) > 300
    assert dict(actual_links) == {
        pair: similarity
        for pair, similarity in expected_links.items()
        if len(pair) == 2
    }
    assert collect_sorted_tuples(
        join.components().select(
            "doc_id", "n_shingles", "component_id", "component_size"
        )
    ) == [
        (doc_id, len(shingle_sets[doc_id]), label, component_ids.count(label))
        for doc_id, label in enumerate(component_ids)
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_similar_sizes_share_a_band_with_enough_segments(threshold):
    bands = SizeBands(threshold)
    for small_size in range(1, 200):
        band, max_distance_to_any, _ = bands.visits(small_size)[0]
        for large_size in range(small_size, int(small_size / threshold) + 1):
            [(_, _, max_distance_to_smaller)] = [
                entry for entry in bands.visits(large_size) if entry[0] == band
            ]
            assert bands.distance(small_size, large_size) <= min(
                max_distance_to_any, max_distance_to_smaller
            )
            assert max(max_distance_to_any, max_distance_to_smaller) < bands.segments(
                band
            )


@pytest.mark.usefixtures("no_broadcast")
def test_keeps_one_row_per_cluster_of_exact_or_near_duplicates(spark):
    rng = Random(1)
    base_words, duplicate_words, unique_words = (
        random_words(rng, 300) for _ in range(3)
    )
    near_duplicates = [
        (
            100 + n,
            " ".join([*base_words[: n % 300], f"edit{n}", *base_words[n % 300 :]]),
        )
        for n in range(600)
    ]
    exact_duplicates = [
        (doc_id, " ".join(duplicate_words))
        for doc_id in [None, 7, 7, 7, *range(1000, 1400)]
    ]
    unrelated_rows = [
        (7, " ".join(unique_words)),
        (8, None),
        (8, None),
        (9, ""),
        (None, "no id"),
    ]
    docs = create_df(
        spark,
        [*near_duplicates, *exact_duplicates, *unrelated_rows, unrelated_rows[-1]],
        "doc_id bigint, text string",
    )
    docs = with_conflicting_columns(
        docs, "row_key", "fingerprint", "stays", "_sieve_word", "Component_Id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_df = create_df(
        spark,
        [near_duplicates[0], exact_duplicates[1], *unrelated_rows],
        "doc_id bigint, text string",
    )
    assert collect_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == collect_sorted_tuples(expected_df)
