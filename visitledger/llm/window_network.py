"""A small network that predicts each token from the tokens on both sides of it.

The embeddings of the neighbours feed one hidden layer; the token itself is masked. The units form a square,
and a token is predicted as its row and then its place in that row, which takes two small softmaxes instead
of one over the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Tokens are handled in strips of this many, and a step of training takes this many strips.
_TOKENS_PER_SEQUENCE = 64
_SEQUENCES_PER_BATCH = 64

_LOGIT_LIMIT = 30.0


class Architecture(NamedTuple):
    """``side`` squared units, ``radius`` neighbours on either hand, and the widths of the two layers."""

    side: int = 32
    radius: int = 2
    embedding: int = 8
    hidden: int = 16

    @property
    def units(self) -> int:
        return self.side * self.side

    @property
    def boundary(self) -> int:
        """The unit that pads the ends of a text. It is seen but never predicted."""
        return self.units

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.units + 1, self.embedding),
            (2 * self.radius, self.embedding, self.hidden),
            (self.side, self.hidden),
            (self.side, self.side, self.hidden),
        ]


def _layers(flat: np.ndarray, architecture: Architecture) -> list[np.ndarray]:
    """Views of the embeddings, the hidden layer, and the output layers for rows and for places in them."""
    ends = np.cumsum([prod(shape) for shape in architecture.shapes])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(flat, ends[:-1]), architecture.shapes)
    ]


def initialize_weights(
    architecture: Architecture, unit_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Weights that predict each unit by its frequency, whatever its neighbours."""
    random = np.random.default_rng(seed)
    weights = np.zeros(sum(map(prod, architecture.shapes)), np.float32)
    embeddings, mixing, rows, places = _layers(weights, architecture)
    embeddings[:] = random.normal(0, 0.3, embeddings.shape)
    mixing[:] = random.normal(0, prod(mixing.shape[:2]) ** -0.5, mixing.shape)
    counts = unit_counts.reshape(architecture.side, architecture.side) + 0.01
    rows[:, 0] = np.log(counts.sum(axis=1) / counts.sum())
    places[:, :, 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Turn each column into probabilities, in place."""
    np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


class _ForwardPass:
    """One forward pass over a batch of strips. The tokens are held in order of their units."""

    def __init__(
        self, layers: list[np.ndarray], architecture: Architecture, strips: np.ndarray
    ):
        embeddings, mixing, rows, places = self._layers = layers
        side = architecture.side
        radius = architecture.radius
        self._units = strips.ravel()
        span = len(self._units) - 2 * radius
        self._neighbours = [
            slice(start, start + span)
            for start in range(2 * radius + 1)
            if start != radius
        ]

        targets = np.full(strips.shape, architecture.boundary, strips.dtype)
        targets[:, :_TOKENS_PER_SEQUENCE] = strips[:, radius:-radius]
        order = targets.ravel().argsort(kind="stable")
        ordered = targets.ravel()[order].astype(np.intp)
        bounds = ordered.searchsorted(np.arange(side + 1) * side).tolist()
        self._by_row = [
            (row, slice(*ends))
            for row, ends in enumerate(pairwise(bounds))
            if ends[0] < ends[1]
        ]
        count = bounds[-1]
        self.order = order[:count]
        self._picks = [
            choice * count + np.arange(count)
            for choice in np.divmod(ordered[:count], side)
        ]

        self._embedded = embeddings.take(self._units, axis=0)
        summed = self._embedded[self._neighbours[0]] @ mixing[0]
        for neighbour, weights in zip(self._neighbours[1:], mixing[1:]):
            summed += self._embedded[neighbour] @ weights
        # The first hidden unit is constant, and so carries the biases of the output layers.
        self._hidden = np.tanh(summed.take(self.order, axis=0))
        self._hidden[:, 0] = 1
        place_logits = np.empty((side, count), embeddings.dtype)
        for row, tokens in self._by_row:
            np.matmul(places[row], self._hidden[tokens].T, out=place_logits[:, tokens])
        self._chances = [_softmax(rows @ self._hidden.T), _softmax(place_logits)]

    def log_probabilities(self) -> np.ndarray:
        return sum(
            np.log(chances.take(picks))
            for chances, picks in zip(self._chances, self._picks)
        )

    def backward(self, gradients: list[np.ndarray]) -> None:
        """Fill zeroed arrays with the gradient of the summed negative log probabilities. This ends the pass."""
        embeddings, mixing, rows, places = self._layers
        of_embeddings, of_mixing, of_rows, of_places = gradients
        for chances, picks in zip(self._chances, self._picks):
            chances.ravel()[picks] -= 1
        row_errors, place_errors = self._chances
        of_rows += row_errors @ self._hidden
        of_hidden = row_errors.T @ rows
        for row, tokens in self._by_row:
            np.matmul(place_errors[:, tokens], self._hidden[tokens], out=of_places[row])
            of_hidden[tokens] += place_errors[:, tokens].T @ places[row]
        of_hidden *= 1 - self._hidden * self._hidden

        of_summed = np.zeros(
            (self._neighbours[0].stop, of_hidden.shape[1]), of_hidden.dtype
        )
        of_summed[self.order] = of_hidden
        of_embedded = np.zeros(self._embedded.shape[::-1], of_hidden.dtype)
        for neighbour, weights, of_weights in zip(self._neighbours, mixing, of_mixing):
            of_weights += self._embedded[neighbour].T @ of_summed
            of_embedded[:, neighbour] += weights @ of_summed.T
        units = self._units.astype(np.intp)
        for dimension, values in enumerate(of_embedded):
            of_embeddings[:, dimension] = np.bincount(units, values, len(embeddings))


class WindowNetwork:
    """Works on streams of units in which at least ``radius`` boundary units part one text from the next."""

    def __init__(self, architecture: Architecture, weights: np.ndarray):
        self.architecture = architecture
        self.weights = weights.copy()
        self._layers = _layers(self.weights, architecture)
        self._momentum = np.zeros_like(weights)
        self._variance = np.zeros_like(weights)
        self._steps = 0

    def strips(self, stream: np.ndarray) -> np.ndarray:
        """The stream in rows of equal length, each with the neighbours of its first and last token."""
        radius = self.architecture.radius
        boundary = self.architecture.boundary
        margins = (
            radius,
            radius + _TOKENS_PER_SEQUENCE - len(stream) % _TOKENS_PER_SEQUENCE,
        )
        padded = np.pad(
            stream.astype(np.min_scalar_type(boundary)),
            margins,
            constant_values=boundary,
        )
        return sliding_window_view(padded, _TOKENS_PER_SEQUENCE + 2 * radius)[
            ::_TOKENS_PER_SEQUENCE
        ]

    @staticmethod
    def _batches(strips: np.ndarray) -> Iterator[np.ndarray]:
        return (
            strips[start : start + _SEQUENCES_PER_BATCH]
            for start in range(0, len(strips), _SEQUENCES_PER_BATCH)
        )

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """The log probability of each unit given its neighbours, and 0 for boundaries."""
        strips = self.strips(stream)
        found = np.zeros(strips.shape, self.weights.dtype)
        for batch, results in zip(self._batches(strips), self._batches(found)):
            forward = _ForwardPass(self._layers, self.architecture, batch)
            results.ravel()[forward.order] = forward.log_probabilities()
        return found[:, :_TOKENS_PER_SEQUENCE].ravel()[: len(stream)]

    def gradient(self, strips: np.ndarray) -> np.ndarray:
        gradient = np.zeros_like(self.weights)
        _ForwardPass(self._layers, self.architecture, strips).backward(
            _layers(gradient, self.architecture)
        )
        return gradient

    def learn(
        self, stream: np.ndarray, rate: float, random: np.random.Generator
    ) -> None:
        """Take Adam steps over all of the stream, in a random order of its strips."""
        for batch in self._batches(random.permutation(self.strips(stream))):
            gradient = self.gradient(batch)
            self._steps += 1
            self._momentum += 0.1 * (gradient - self._momentum)
            self._variance += 0.01 * (gradient * gradient - self._variance)
            spread = np.sqrt(self._variance / (1 - 0.99**self._steps)) + 0.1
            self.weights -= rate / (1 - 0.9**self._steps) * self._momentum / spread
