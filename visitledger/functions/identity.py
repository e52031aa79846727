"""IDs and normalized join keys for reports, patients and phones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    md5,
    nullif,
    regexp_replace,
    regexp_substr,
)

# Replaces null fields when hashing an ID. Stored events and forms reference IDs built with this value.
_NULL_PLACEHOLDER = "None"


def content_id(*fields: Column) -> Column:
    """Return the MD5 hex digest of the concatenated fields."""
    return md5(array_join(array(*fields), "", _NULL_PLACEHOLDER))


def phone_key(phone: Column) -> Column:
    """Normalize a phone number to its last nine digits. Return null if there are fewer or all nine are zero."""
    return regexp_substr(
        regexp_replace(phone, "[^0-9]+", ""), lit(r"(?!0{9})[0-9]{9}\z")
    )


def name_key(upper_case_name: Column) -> Column:
    """Strip non-letter characters from a name. Return null if the result is empty."""
    return nullif(regexp_replace(upper_case_name, r"\P{L}+", ""), lit(""))


def normalize_integer_string(cell: Column) -> Column:
    """Strip leading zeros and a trailing ``.0`` from a spreadsheet integer. Return null for other values."""
    digits = regexp_substr(cell, lit(r"\A[0-9]{1,18}(?=(?:\.0)?\z)"))
    return digits.cast("bigint").cast("string")


def safe_folder_name(text: Column) -> Column:
    """Build a folder name from a slug and a hash, keeping values that differ only in case or spacing distinct."""
    slug = regexp_replace(text, "[^A-Za-z0-9]+", "_").substr(1, 40)
    return concat(slug, lit("-"), md5(text).substr(1, 16))
