"""Score documents by pseudo-likelihood: the probability of each word given its left and right context.

The network's vocabulary consists of units: one per frequent word, plus suffix classes for all other words.
A word's probability is P(unit | context) * P(word | unit), with the second factor estimated from corpus counts.
Tokenization splits on ASCII whitespace, lowercases A-Z, and strips leading and trailing ``.,;:`` characters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from visitledger.llm.batches import (
    TextBatchFunction,
    TokenizedBatch,
    map_text_to_struct,
    hash_words,
    split_words,
    iter_text_slices,
    valid_utf8_text,
    pad_sequences,
)
from visitledger.llm.documents import with_struct_fields
from visitledger.llm.window_network import (
    Architecture,
    WindowNetwork,
    initialize_weights,
)
from visitledger.operators.staging import stage

# Pseudocount for words that do not occur in the training corpus.
_UNSEEN_COUNT = 0.5

# Hash bucket boundaries that split an epoch into parts. Weights are averaged across tasks after each part.
# The first parts are small so that tasks synchronize early, before their weights diverge.
_PART_BOUNDARIES = (0, 1, 4, 16)


def _num_suffix_classes(architecture: Architecture) -> int:
    """Return the number of leading unit IDs reserved for suffix classes. The rest represent single words."""
    return architecture.units // 4


def _tokenize_and_hash(
    texts: pa.Array, architecture: Architecture
) -> tuple[TokenizedBatch, np.ndarray, np.ndarray]:
    """Return the tokenized texts, plus the hash and suffix class of each distinct word."""
    words = split_words(texts)
    trimmed = pc.ascii_trim(words.distinct, ".,;:").dictionary_encode()
    suffixes = pc.binary_slice(
        trimmed.dictionary.cast(pa.binary()), -3, 1 << 30
    ).dictionary_encode()
    classes = (
        hash_words(suffixes.dictionary) % np.uint64(_num_suffix_classes(architecture))
    ).astype(np.int32)
    merged = TokenizedBatch(
        trimmed.dictionary, trimmed.indices.to_numpy()[words.places], words.counts
    )
    return (
        merged,
        hash_words(merged.distinct).view(np.int64),
        classes[suffixes.indices.to_numpy()],
    )


def _iter_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return iter_text_slices(batch["text"] for batch in batches)


def _count_words(docs: DataFrame, architecture: Architecture) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _iter_texts(batches):
            words, hashes, suffix_classes = _tokenize_and_hash(texts, architecture)
            occurrences = np.bincount(words.places, minlength=len(hashes))
            yield pa.record_batch(
                {"word": hashes, "ending": suffix_classes, "n": occurrences}
            )

    batch_counts = docs.select(valid_utf8_text()).mapInArrow(
        count_partition, "word bigint, ending int, n bigint"
    )
    return stage(
        batch_counts.filter("n > 0")
        .groupBy("word", "ending")
        .agg(F.sum("n").alias("n"))
    )


def _build_lexicon(
    counts: DataFrame, architecture: Architecture, max_size: int
) -> dict[str, np.ndarray]:
    """Build a lexicon of the most frequent words, sorted by hash, along with the count of every unit.

    Holds at most ``max_size`` words. Words with the same frequency are either all included or all excluded.
    """
    histogram = counts.groupBy("n").count().orderBy(desc("n")).take(max_size)
    cutoffs = [
        n
        for (n, _), n_words in zip(histogram, accumulate(row[1] for row in histogram))
        if n_words <= max_size
    ]
    frequent_words = (
        counts.filter(col("n") >= min(cutoffs) if cutoffs else lit(False))
        .toArrow()
        .sort_by("word")
    )
    words, units, frequencies = (
        frequent_words[name].to_numpy().copy() for name in ("word", "ending", "n")
    )

    unit_counts = np.zeros(architecture.units)
    for suffix_class, total in counts.groupBy("ending").sum("n").collect():
        unit_counts[suffix_class] = total
    first_word_unit = _num_suffix_classes(architecture)
    top_indices = np.argsort(-frequencies, kind="stable")[
        : architecture.units - first_word_unit
    ]
    np.subtract.at(unit_counts, units[top_indices], frequencies[top_indices])
    units[top_indices] = first_word_unit + np.arange(len(top_indices))
    unit_counts[units[top_indices]] = frequencies[top_indices]
    unit_counts[:first_word_unit] += _UNSEEN_COUNT
    return {
        "words": words,
        "units": units,
        "counts": frequencies,
        "unit_counts": unit_counts,
    }


class _EncodedBatch:
    """A batch of texts encoded as one ``stream`` of unit IDs, where text i begins at ``starts[i]``."""

    def __init__(
        self,
        texts: pa.Array,
        architecture: Architecture,
        lexicon: dict[str, np.ndarray],
    ):
        self.words, self.hashes, self.units = _tokenize_and_hash(texts, architecture)
        lexicon_indices = lexicon["words"].searchsorted(self.hashes)
        self.listed = lexicon_indices < len(lexicon["words"])
        self.listed[self.listed] = (
            lexicon["words"][lexicon_indices[self.listed]] == self.hashes[self.listed]
        )
        self.entries = lexicon_indices[self.listed]
        self.units[self.listed] = lexicon["units"][self.entries]
        self.stream, self.starts = pad_sequences(
            self.units[self.words.places],
            self.words.counts,
            architecture.radius,
            architecture.boundary,
        )


def _train_part(
    docs: DataFrame,
    architecture: Architecture,
    lexicon: Broadcast,
    weights: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train on each partition independently and average the resulting parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(architecture, weights)
        rng = np.random.default_rng(seed)
        n_tokens = 0
        for texts in _iter_texts(batches):
            encoded = _EncodedBatch(texts, architecture, lexicon.value)
            network.learn(encoded.stream, learning_rate, rng)
            n_tokens += len(encoded.words.places)
        if n_tokens:
            indices = np.arange(len(weights))
            yield pa.record_batch(
                {
                    "place": indices,
                    "weight": network.weights,
                    "seen": np.full(len(weights), n_tokens),
                }
            )

    task_weights = docs.mapInArrow(
        train_partition, "place bigint, weight float, seen bigint"
    )
    means = (
        task_weights.groupBy("place")
        .agg(expr("float(sum(double(weight) * seen) / sum(seen)) AS weight"))
        .toArrow()
    )
    return means.sort_by("place")["weight"].to_numpy() if len(means) else weights


@dataclass(frozen=True)
class LanguageModel:
    """A network's architecture and weights, its size-limited broadcast lexicon, and the full word count table."""

    architecture: Architecture
    weights: np.ndarray
    lexicon: Broadcast
    counts: DataFrame


def train_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    *,
    epochs: int = 1,
    learning_rate: float = 0.02,
    lexicon_size: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Count words and train the network on the full ``text`` of every document.

    Duplicate rows are counted each time. Null texts and texts without words are ignored. An empty corpus
    produces an untrained model. The weights vary slightly with the partitioning of the input.

    Args:
        lexicon_size: Maximum number of word counts to broadcast. The remaining counts are looked up with a join,
            so this does not affect scores as long as it covers every word that has its own unit.
    """
    counts = _count_words(docs, architecture)
    lexicon = docs.sparkSession.sparkContext.broadcast(
        _build_lexicon(counts, architecture, lexicon_size)
    )
    weights = initialize_weights(architecture, lexicon.value["unit_counts"], seed)
    bucket = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_PART_BOUNDARIES[-1]))
    for step, (start, end) in enumerate(list(pairwise(_PART_BOUNDARIES)) * epochs):
        part = docs.filter((bucket >= start) & (bucket < end)).select(valid_utf8_text())
        weights = _train_part(
            part,
            architecture,
            lexicon,
            weights,
            learning_rate / math.sqrt(1 + step),
            seed + step,
        )
    return LanguageModel(architecture, weights, lexicon, counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each full ``text`` and return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity``.

    The log-likelihood is the sum of the natural log probability of each word given its context. Lower
    perplexity means the text is more similar to the training corpus.

    Returns one row per input row, even for null or duplicate IDs, so empty input gives empty output. Null texts
    and texts without words have a log-likelihood of 0 and a null perplexity. Extra columns are ignored.
    """
    architecture = model.architecture
    weights = model.weights
    broadcast_lexicon = model.lexicon

    def make_scorer() -> TextBatchFunction:
        network = WindowNetwork(architecture, weights)
        lexicon = broadcast_lexicon.value

        def score_batch(texts: pa.Array) -> Iterator[tuple]:
            encoded = _EncodedBatch(texts, architecture, lexicon)
            counts = np.full(len(encoded.hashes), _UNSEEN_COUNT)
            counts[encoded.listed] = lexicon["counts"][encoded.entries]
            word_log_probs = np.log(counts / lexicon["unit_counts"][encoded.units])
            unit_log_probs = np.add.reduceat(
                network.log_probabilities(encoded.stream),
                encoded.starts,
                dtype=np.float64,
            )
            word_ids_by_text = np.split(
                encoded.words.places, np.cumsum(encoded.words.counts)[:-1]
            )
            for ids, unit_log_prob in zip(word_ids_by_text, unit_log_probs):
                yield len(ids), unit_log_prob + word_log_probs[
                    ids
                ].sum(), encoded.hashes[ids[~encoded.listed[ids]]]

        return score_batch

    score_struct = map_text_to_struct(
        "n_tokens bigint, if_unseen double, rare_words array<bigint>", make_scorer
    )
    scored = with_struct_fields(docs.select("doc_id", "text"), score_struct).drop(
        "text"
    )
    scored = stage(scored.withColumn("row", monotonically_increasing_id()))
    # Correct for out-of-lexicon words, which were scored as unseen. They are rare, so the join has no hot keys.
    corrections = (
        scored.select("row", explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(F.sum(log(col("n") / _UNSEEN_COUNT)).alias("correction"))
    )
    return (
        scored.join(corrections, "row", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "if_unseen + coalesce(correction, 0D) AS log_likelihood",
        )
        .withColumn(
            "pseudo_perplexity", expr("exp(-try_divide(log_likelihood, n_tokens))")
        )
    )
