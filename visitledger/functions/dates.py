"""Parsers for user-entered and system-generated dates. Invalid input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, try_to_date, when

_DAY_OR_MONTH = "([0-9]{1,2})"
_YEAR = "((?!0000)[0-9]{4})"
_ISO_DATE = f"{_YEAR}-([0-9]{{2}})-([0-9]{{2}})"
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_MONTH_NAME = "(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"


def _whole(pattern: str) -> str:
    # Anchor with \z because "$" would also match before a trailing newline.
    return rf"(?s)\A{pattern}\z"


def _parse_date_by_pattern(text: Column, pattern: str, iso_template: str) -> Column:
    anchored = _whole(pattern)
    return when(
        text.rlike(anchored),
        regexp_replace(text, anchored, iso_template).try_cast("date"),
    )


def typed_date(text: Column) -> Column:
    """Parse a user-entered day, month and four-digit year with any non-digit prefix and separators, but no suffix."""
    return _parse_date_by_pattern(
        text, f"[^0-9]*{_DAY_OR_MONTH}[^0-9]+{_DAY_OR_MONTH}[^0-9]+{_YEAR}", "$3-$2-$1"
    )


def parse_dotted_date(text: Column) -> Column:
    """Parse a date in strict ``day.month.year`` format with a four-digit year."""
    return _parse_date_by_pattern(
        text, rf"{_DAY_OR_MONTH}\.{_DAY_OR_MONTH}\.{_YEAR}", "$3-$2-$1"
    )


def parse_short_year_date(text: Column) -> Column:
    """Parse a date in strict ``day.month.yy`` format, mapping years 69-99 to 19xx and 00-68 to 20xx."""
    return coalesce(
        _parse_date_by_pattern(
            text,
            rf"{_DAY_OR_MONTH}\.{_DAY_OR_MONTH}\.([0-5][0-9]|6[0-8])",
            "20$3-$2-$1",
        ),
        _parse_date_by_pattern(
            text, rf"{_DAY_OR_MONTH}\.{_DAY_OR_MONTH}\.(69|[7-9][0-9])", "19$3-$2-$1"
        ),
    )


def parse_form_date(text: Column) -> Column:
    """Parse a date formatted as ``2018-06-03`` (ignoring any time and zone), ``6/3/2018`` or ``Jun 3 2018``."""
    return coalesce(
        _parse_date_by_pattern(text, f"{_ISO_DATE}(?:[T ].*)?", "$1-$2-$3"),
        _parse_date_by_pattern(
            text, f"{_DAY_OR_MONTH}/{_DAY_OR_MONTH}/{_YEAR}", "$3-$1-$2"
        ),
        when(
            text.rlike(_whole(f"{_MONTH_NAME} {_DAY_OR_MONTH} {_YEAR}")),
            try_to_date(text, "MMM d yyyy"),
        ),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date (as midnight) or an ISO timestamp without a time zone."""
    return when(
        text.rlike(_whole(f"{_ISO_DATE}(?:[T ]{_TIME_OF_DAY})?")),
        text.try_cast("timestamp_ntz"),
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in strict ``2018-06-03T09:15:00Z`` format."""
    return when(
        text.rlike(_whole(f"{_ISO_DATE}T{_TIME_OF_DAY}Z")),
        text.substr(1, 19).try_cast("timestamp_ntz"),
    )
