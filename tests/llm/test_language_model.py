"""Test the network against a reference implementation, and scoring on synthetic sentences with a fixed grammar."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    split_on_whitespace,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples
from visitledger.llm.language_model import score_documents, train_language_model
from visitledger.llm.window_network import Architecture, WindowNetwork

TINY_ARCHITECTURE = Architecture(side=3, radius=2, embedding=2, hidden=4)


@pytest.fixture(scope="module")
def weights() -> np.ndarray:
    return np.random.default_rng(1).normal(
        0, 0.7, sum(map(math.prod, TINY_ARCHITECTURE.shapes))
    )


def test_each_token_is_predicted_only_from_its_context_window(weights):
    token_ids = np.random.default_rng(2).integers(0, TINY_ARCHITECTURE.units + 1, 4200)
    layer_weights = np.split(
        weights, np.cumsum(list(map(math.prod, TINY_ARCHITECTURE.shapes)))[:-1]
    )
    embeddings, hidden_weights, row_weights, column_weights = map(
        np.reshape, layer_weights, TINY_ARCHITECTURE.shapes
    )
    padded = np.pad(token_ids, 2, constant_values=TINY_ARCHITECTURE.boundary)

    def compute_reference_log_prob(pos: int, token_id: int) -> float:
        context = padded[[pos, pos + 1, pos + 3, pos + 4]]
        hidden = np.append(
            1, np.tanh(np.einsum("ne,neh->h", embeddings[context], hidden_weights))[1:]
        )
        row, column = divmod(token_id, TINY_ARCHITECTURE.side)
        row_scores = np.exp(row_weights @ hidden)
        column_scores = np.exp(column_weights[row] @ hidden)
        return math.log(
            row_scores[row]
            / row_scores.sum()
            * column_scores[column]
            / column_scores.sum()
        )

    expected = [
        (
            0
            if token_id == TINY_ARCHITECTURE.boundary
            else compute_reference_log_prob(pos, token_id)
        )
        for pos, token_id in enumerate(token_ids)
    ]
    np.testing.assert_allclose(
        WindowNetwork(TINY_ARCHITECTURE, weights).log_probabilities(token_ids), expected
    )


def test_pseudo_likelihood_gradient_matches_finite_differences(weights):
    token_ids = np.random.default_rng(3).integers(0, TINY_ARCHITECTURE.units + 1, 150)

    def compute_loss(perturbed_weights: np.ndarray) -> float:
        return (
            -WindowNetwork(TINY_ARCHITECTURE, perturbed_weights)
            .log_probabilities(token_ids)
            .sum()
        )

    network = WindowNetwork(TINY_ARCHITECTURE, weights)
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    np.testing.assert_allclose(
        network.gradient(network.strips(token_ids)), numerical_gradient, atol=1e-5
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = Random(1)

    def generate_document() -> list[str]:
        return " ".join(
            f"the cat{n} eats fish{n} today." for n in rng.choices(range(9), k=200)
        ).split()

    model = train_language_model(
        create_texts_df(
            spark, [" ".join(generate_document()) for _ in range(600)]
        ).repartition(2)
    )
    held_out = [generate_document() for _ in range(5)]
    texts = [
        " ".join(words)
        for words in held_out + [rng.sample(words, len(words)) for words in held_out]
    ]
    perplexities = [
        row[-1]
        for row in collect_sorted_tuples(
            score_documents(create_texts_df(spark, texts), model)
        )
    ]
    assert 3 * max(perplexities[:5]) < min(perplexities[5:])


def test_edge_case_scores_match_for_in_memory_and_joined_counts(spark):
    frequent_words_text = " ".join(f"c{n} " * (100 + n) for n in range(7))
    texts = [
        *EDGE_CASE_TEXTS,
        frequent_words_text,
        " ".join(random_words(Random(1), 2000, vocabulary=500)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "never seen")]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string"), "n_tokens", "row", "word"
    )
    in_memory_df, joined_df = (
        score_documents(
            docs,
            train_language_model(
                docs.dropna(subset="doc_id"),
                TINY_ARCHITECTURE,
                epochs=0,
                lexicon_size=size,
            ),
        )
        for size in (10_000, 9)
    )
    assert_same_rows(in_memory_df, joined_df)
    scores = collect_sorted_tuples(in_memory_df)
    assert sorted(row[1] for row in scores) == sorted(
        len(split_on_whitespace(text)) for _, text in rows
    )
    assert all(
        row[2:] == (0, None) if row[1] == 0 else row[2] < 0 < row[3] for row in scores
    )
