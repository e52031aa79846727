"""Per-document token counts for a unigram tokenizer, computed without materializing the tokens."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from visitledger.llm.batches import TextBatchFunction, map_text_to_struct
from visitledger.llm.documents import with_struct_fields

# Unigram tokenizers score an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Patterns that split normalized text into chunks: before spaces and around ASCII non-letters, or only before spaces.
_NON_LETTERS = r"\x00-\x40\x5B-\x60\x7B-\x7F"
_WORD_OR_SYMBOL_PATTERN = re.compile(f"▁*[^▁{_NON_LETTERS}]+|▁*[{_NON_LETTERS}]+|▁+")
_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
_WHOLE_TEXT_PATTERN = re.compile(".+", re.DOTALL)

# Limits for the per-task token count cache: number of entries, and chunk length in characters.
_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 64


class UnigramCounter(dict):
    """Counts the pieces in the best segmentation of a text, memoizing the count for each chunk.

    Texts are split only at boundaries that no vocabulary piece can span. Every segmentation therefore shares
    those boundaries, and the per-chunk counts sum to the exact total.
    """

    def __init__(self, model_proto: bytes):
        super().__init__()
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        piece_ids = list(range(len(processor)))
        is_byte = processor.is_byte(piece_ids)
        special_flags = zip(
            is_byte,
            processor.is_control(piece_ids),
            processor.is_unknown(piece_ids),
            processor.is_unused(piece_ids),
        )
        regular_ids = [
            piece_id
            for piece_id, flags in zip(piece_ids, special_flags)
            if not any(flags)
        ]
        scores = dict(
            zip(processor.id_to_piece(regular_ids), processor.get_score(regular_ids))
        )

        self._spells_bytes = any(is_byte)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

        # Without byte fallback, consecutive unknown characters merge into one token, which chunking must not split.
        patterns = (
            [_WORD_OR_SYMBOL_PATTERN, _WORD_PATTERN]
            if self._spells_bytes
            else [_WORD_PATTERN] if "▁" in scores else []
        )
        safe_patterns = (
            pattern for pattern in patterns if all(map(pattern.fullmatch, scores))
        )
        self._chunks = next(safe_patterns, _WHOLE_TEXT_PATTERN).findall

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self._chunks(self._model.normalize(text))))

    def __missing__(self, chunk: str) -> int:
        count = self._viterbi(chunk)
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            if len(self) >= _MAX_CACHED_CHUNKS:
                self.clear()
            self[chunk] = count
        return count

    def _matches(self, chunk: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Return (end index, (length, score, token count)) per matching piece, by end index and then longest first.

        An unknown character that may merge with its neighbor has a token count of 0.
        """
        known_matches = self._automaton.iter(chunk)
        if self._alphabet.issuperset(chunk):
            return known_matches
        unknown_matches = [
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._spells_bytes else 0,
                ),
            )
            for index, char in enumerate(chunk)
            if char not in self._alphabet
        ]
        return iter(
            sorted([*known_matches, *unknown_matches], key=lambda match: match[0])
        )

    def _viterbi(self, chunk: str) -> int:
        """Return the token count of the chunk's highest-scoring segmentation.

        A path is replaced only by a strictly better one, so ties go to the path with the longest last piece.
        Entry i describes the best path ending at character i. The sentinel entry at index -1 is the empty path.
        """
        best_scores = [-math.inf] * len(chunk) + [0.0]
        token_counts = [0] * len(best_scores)
        unknown_positions = set()
        for end, (length, score, num_tokens) in self._matches(chunk):
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                if not num_tokens:
                    num_tokens = prev_end not in unknown_positions
                    unknown_positions.add(end)
                best_scores[end] = score
                token_counts[end] = token_counts[prev_end] + num_tokens
        return token_counts[-2]


def count_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the most likely segmentation of each full ``text``.

    Pieces, scores, normalization and byte fallback come from a SentencePiece model file, which is read on the
    driver. It is treated as a unigram model even if it was trained with another algorithm. Scores are summed in
    double precision, and special tokens are not counted. No shuffle is required.

    Rows are processed independently, so duplicates are preserved and empty input gives empty output. Null or
    empty text has zero tokens. An existing ``n_tokens`` column is overwritten.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def create_batch_counter() -> TextBatchFunction:
        counter = UnigramCounter(model_broadcast.value)
        return lambda texts: ((counter.count(text),) for text in texts.to_pylist())

    return with_struct_fields(
        docs, map_text_to_struct("n_tokens bigint", create_batch_counter)
    )
