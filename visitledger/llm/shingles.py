"""Word shingle sets and the segment signatures used to find similar sets.

A set is a sorted array of 64-bit hashes, and the hash space is partitioned into equal segments. By the pigeonhole
principle, two sets that differ in fewer elements than there are segments match exactly in at least one segment.
If they differ in fewer than twice that many, some segment matches after at most one deletion.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from visitledger.llm.batches import hash_words, split_words, pad_sequences

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)

# Upper bound on the number of words in a Spark string.
_MAX_SET_SIZE = 1 << 31

# Use more segments than the required minimum, so that probes can skip empty and frequent ones.
_SEGMENT_SLACK_FACTOR = Fraction(23, 20)

_MAX_PARITY_WORDS = 128


def _mix64(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _SPLITMIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * multiplier
    return values ^ (values >> np.uint64(31))


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct word n-gram hashes.

    A text with fewer than ``shingle_size`` words has one shingle, and a text without words has none.
    """
    words = split_words(texts)
    padded, starts = pad_sequences(
        hash_words(words.distinct)[words.places], words.counts, shingle_size, 0
    )
    ngram_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes += padded[offset : offset + len(ngram_hashes)]
    ngram_hashes = _mix64(ngram_hashes)
    for start, word_count in zip(starts.tolist(), words.counts.tolist()):
        shingles = np.sort(
            ngram_hashes[
                start : start + max(word_count - shingle_size + 1, min(word_count, 1))
            ]
        )
        is_first_occurrence = np.ones(len(shingles), bool)
        np.not_equal(shingles[1:], shingles[:-1], out=is_first_occurrence[1:])
        yield shingles[is_first_occurrence]


class SizeBands:
    """Ranges of set sizes that share a segment layout, for a given Jaccard threshold.

    Bands are wide enough that similar sets fall in the same or adjacent bands. A pair is matched in the smaller
    set's band: each set is indexed in its own band, and probes that band and, if needed, the one below.
    """

    def __init__(self, threshold: Fraction):
        self._shared = threshold.numerator
        self._whole = threshold.denominator
        self._tops = [1]
        while self._tops[-1] < _MAX_SET_SIZE:
            self._tops.append(int((self._tops[-1] + 1) * Fraction(5, 4) / threshold))
        self._layouts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def distance(self, size: int, other_size: int) -> int:
        """Return the maximum size of the symmetric difference between similar sets of these sizes."""
        return (
            (size + other_size)
            * (self._whole - self._shared)
            // (self._whole + self._shared)
        )

    def _distance_to_any(self, size: int) -> int:
        return self.distance(size, size * self._whole // self._shared)

    def visits(self, size: int) -> list[tuple[int, int, int]]:
        """Return the bands that a set of this size probes, starting with its own.

        Each entry is (band, maximum distance to any match, maximum distance to a match of equal or smaller size).
        """
        if size == 0:
            return []
        own_band = bisect_left(self._tops, size)
        visits = [(own_band, self._distance_to_any(size), self.distance(size, size))]
        if own_band and self._tops[own_band - 1] * self._whole >= size * self._shared:
            max_distance = self.distance(size, self._tops[own_band - 1])
            visits.append((own_band - 1, max_distance, max_distance))
        return visits

    def segments(self, band: int) -> int:
        return int(self._distance_to_any(self._tops[band]) * _SEGMENT_SLACK_FACTOR) + 1

    def signatures(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature and size of each segment of a set.

        A signature is the sum of the segment's elements and a salt, so deleting an element subtracts it.
        """
        if band not in self._layouts:
            segment_ids = np.arange(self.segments(band), dtype=np.uint64)
            lower_bounds = segment_ids * np.uint64((2**64 - 1) // len(segment_ids))
            self._layouts[band] = lower_bounds, _mix64(
                segment_ids + np.uint64((band + 1) << 32)
            )
        lower_bounds, salts = self._layouts[band]
        offsets = np.full(len(lower_bounds) + 1, len(shingles))
        offsets[:-1] = shingles.searchsorted(lower_bounds)
        prefix_sums = np.zeros(len(shingles) + 1, np.uint64)
        shingles.cumsum(out=prefix_sums[1:])
        boundary_sums = prefix_sums[offsets]
        return (
            boundary_sums[1:] - boundary_sums[:-1] + salts,
            offsets[1:] - offsets[:-1],
        )

    def parity(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return a parity bitmap in which each element flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        num_bits = 64 * min(self.segments(band) // 2 + 1, _MAX_PARITY_WORDS)
        flip_counts = np.bincount(
            (shingles % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
        )
        return np.packbits(flip_counts & 1).view(np.int64)
