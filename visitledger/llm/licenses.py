"""Detect license notices and SPDX tags in documents and resolve the effective license terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from visitledger.llm.batches import map_text_to_struct
from visitledger.llm.documents import with_struct_fields
from visitledger.llm.license_expressions import (
    RESTRICTION_SCORES,
    MalformedExpression,
    LicenseTerms,
    evaluate,
    classify_license,
)

# Maps each notice phrase to the license family it indicates.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = BASE_NOTICES | {
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "unlicense",
}

_TAG = "spdx license identifier"
_EXPRESSION_PATTERN = re.compile(rb"[ \t]*:?([A-Za-z0-9.+() \t-]*)")
_WORD_PATTERN = re.compile(rb"[a-z0-9\x80-\xFF]+")

# Lowercases A-Z and replaces word separators with spaces, preserving byte offsets.
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else ord(" ")
    for byte in bytes(range(256)).lower()
)

_RESULT_SCHEMA = """n_words bigint, notices array<struct<phrase: string, label: string, word: bigint>>,
    expressions array<string>, labels array<string>, license string, terms string, score double"""


def _join_with_word_boundaries(words: list[bytes]) -> str:
    """Join words with a space on each side so only whole words match. Each byte decodes to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _get_outermost_labels(notices: list[tuple[int, int, str, str]]) -> Iterator[str]:
    """Yield the labels of notices that are not contained in a longer notice."""
    max_end = 0
    for start, length, _, label in sorted(
        notices, key=lambda notice: (notice[0], -notice[1])
    ):
        if start + length > max_end:
            max_end = start + length
            yield label


def _resolve_notice_terms(
    notices: list[tuple[int, int, str, str]],
) -> list[LicenseTerms]:
    """Return the terms of the outermost notices, ignoring "all rights reserved" if a license is also granted."""
    detected_terms = [
        LicenseTerms(label, classify_license(label)[1])
        for label in set(_get_outermost_labels(notices))
    ]
    return [
        terms for terms in detected_terms if terms.kind != "reserved"
    ] or detected_terms


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, _TAG: None}.items():
            words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
            self._automaton.add_word(
                _join_with_word_boundaries(words), (len(words), phrase, label)
            )
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> Iterator[tuple]:
        return map(self._scan, texts.cast(pa.binary()).to_pylist())

    def _matches(
        self, words: list[bytes]
    ) -> Iterator[tuple[int, int, str, str | None]]:
        """Yield the start word index, length in words, phrase and label of each match."""
        joined_text = _join_with_word_boundaries(words)
        prev_end = 0
        word_count = 0
        for end, (length, phrase, label) in self._automaton.iter(joined_text):
            word_count += joined_text.count(" ", prev_end, end)
            prev_end = end
            yield word_count - length, length, phrase, label

    def _scan(self, text: bytes) -> tuple:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = sorted(self._matches(words))
        notices = [match for match in matches if match[2] != _TAG]
        tag_ends = [
            start + length - 1 for start, length, phrase, _ in matches if phrase == _TAG
        ]
        offsets = (
            [word.end() for word in _WORD_PATTERN.finditer(normalized)]
            if tag_ends
            else []
        )
        expressions = [
            _EXPRESSION_PATTERN.match(text, offsets[i])[1].decode().strip(" \t.-")
            for i in tag_ends
        ]

        labels = {label for *_, label in notices}
        tag_terms = []
        for expression in set(expressions):
            try:
                terms, families = evaluate(expression)
            except MalformedExpression:
                terms, families = LicenseTerms("malformed-tag", "unknown"), {
                    "malformed-tag"
                }
            tag_terms.append(terms)
            labels |= families
        strictest = max(
            tag_terms or _resolve_notice_terms(notices),
            key=lambda terms: terms.rank,
            default=None,
        )
        license_fields = (
            (*strictest, RESTRICTION_SCORES[strictest.kind])
            if strictest
            else (None, None, 0.0)
        )
        notice_records = [(phrase, label, start) for start, _, phrase, label in notices]
        return len(words), notice_records, expressions, sorted(labels), *license_fields


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each full ``text`` for notice phrases and SPDX tags in a single pass using an Aho-Corasick automaton.

    Matching ignores ASCII case and punctuation. No shuffle is required. Adds the following columns,
    overwriting any existing columns with the same names:

    - ``n_words`` and ``notices``: the word count, and each phrase match with its label and zero-based word offset;
    - ``expressions``: the expression following each ``SPDX-License-Identifier`` tag on the same line;
    - ``labels``: the sorted license families found in notices or tags;
    - ``license``, ``terms`` and ``score``: the strictest applicable license, its category, and its restriction
      score from 0 to 1. Tags take precedence over notices, and a malformed tag has unknown terms.

    Rows are processed independently, so duplicates are preserved and empty input gives empty output. Null or
    empty text has no words. If nothing matches, the license and terms are null and the score is 0.
    """
    return with_struct_fields(
        docs, map_text_to_struct(_RESULT_SCHEMA, lambda: _LicenseScanner(notices))
    )
