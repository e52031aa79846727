"""Column expressions for text normalization and word tokenization."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)

# Spark regex patterns. Java checks the ranges of a character class in order, so the most common come first.

# One or more characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"\S+"

# One or more ASCII letters, ASCII digits or non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_on_whitespace(text: Column) -> Column:
    return regexp_extract_all(text, lit(NON_WHITESPACE_PATTERN), 0)


def extract_cased_words(text: Column) -> Column:
    """Extract words, dropping ASCII punctuation and preserving case."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def extract_normalized_words(text: Column) -> Column:
    """Extract words, dropping ASCII punctuation and lowercasing ASCII letters."""
    return extract_cased_words(ascii_lower(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once even if ``body`` reuses it, e.g. for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]
