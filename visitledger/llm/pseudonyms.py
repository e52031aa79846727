"""Pseudonymize personal identifiers, dates, addresses and credentials with format-preserving encryption.

Each PII handler takes a candidate value and returns its pseudonym, or None if the value fails validation.
A pseudonym always passes the same validation, which makes it reversible with the key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from string import ascii_lowercase
from string import digits as DIGITS

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from visitledger.llm.batches import map_text_to_struct
from visitledger.llm.documents import unique_column_name, with_struct_fields
from visitledger.llm.feistel import Feistel

# Supported dates, as ordinals. Dates are only recognized and permuted within this range.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"

# Valid card number lengths by first digit: airlines, major networks, then fuel cards and national networks.
# These exclude Unix timestamps and ISBNs, one in ten of which would pass the Luhn check.
_CARD_LENGTHS = (
    {"1": range(15, 16)}
    | dict.fromkeys("23456", range(13, 20))
    | dict.fromkeys("789", range(16, 20))
)

# Valid IPv4 octet values by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _restore_separators(value: str, characters: str) -> str:
    """Replace the digits and uppercase letters of ``value`` with ``characters``, preserving its separators."""
    replacements = iter(characters)
    return re.sub("[0-9A-Z]", lambda _: next(replacements), value)


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymize_card(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the check digit."""
    number = _extract_digits(value)
    if (
        len(number) not in _CARD_LENGTHS.get(number[0], ())
        or _luhn_check_digit(number[:-1]) != number[-1]
    ):
        return None
    payload = number[0] + cipher.characters(number[1:-1], [DIGITS], "card" + number[0])
    return _restore_separators(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in account + country + '00')) % 97:02}"


def _pseudonymize_iban(value: str, cipher: Feistel) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = cipher.characters(account, [DIGITS, ascii_lowercase], "iban" + country)
    return _restore_separators(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(value: str, cipher: Feistel) -> str | None:
    parts = [int(part) for part in value.split("-")]
    domains = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
    if not all(part in domain for part, domain in zip(parts, domains)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.choices(parts, domains, "ssn"))


def _pseudonymize_phone(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a phone number, preserving the leading digits of the country code.

    A North American number maps to the same pseudonym with or without its +1 prefix.
    """
    number = _extract_digits(value)
    if not 8 <= len(number) <= 15:
        return None
    prefix_len = 0 if value[0] != "+" else 1 if number[0] in "17" else 2
    return _restore_separators(
        value,
        number[:prefix_len] + cipher.characters(number[prefix_len:], [DIGITS], "phone"),
    )


def _pseudonymize_ip_address(value: str, cipher: Feistel) -> str | None:
    octets = [int(part) for part in value.split(".")]
    domains = [_OCTET_RANGES[len(part)] for part in value.split(".")]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.choices(octets, domains, "ip")))


def _pseudonymize_date(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a date consistently across formats. Dots imply day-first order and slashes month-first."""
    date_formats = {
        "-": "{year}-{month:02}-{day:02}",
        ".": "{day:02}.{month:02}.{year}",
        "/": "{month:02}/{day:02}/{year}",
        ",": "{name} {day}, {year}",
        " ": "{day} {name} {year}",
    }
    fmt = next(fmt for separator, fmt in date_formats.items() if separator in value)
    parts = dict(zip(re.findall("[a-z]+", fmt), re.findall(r"\w+", value)))
    month = _MONTHS.index(parts["name"]) + 1 if "name" in parts else int(parts["month"])
    try:
        ordinal = date(int(parts["year"]), month, int(parts["day"])).toordinal()
    except ValueError:
        return None
    if ordinal not in _DATE_ORDINALS:
        return None
    pseudonym = date.fromordinal(*cipher.choices([ordinal], [_DATE_ORDINALS], "date"))
    return fmt.format(
        year=pseudonym.year,
        month=pseudonym.month,
        day=pseudonym.day,
        name=_MONTHS[pseudonym.month - 1],
    )


def _pseudonymize_email(value: str, cipher: Feistel) -> str:
    """Pseudonymize an email address, except for its top-level domain."""
    address, dot, tld = value.rpartition(".")
    return cipher.characters(address, [DIGITS, ascii_lowercase], "email") + dot + tld


def _pseudonymize_secret(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a credential, preserving its key name or ``AKIA`` prefix.

    In a key-value pair, the value must contain a digit. Hexadecimal values remain hexadecimal.
    """
    prefix = re.match(r"""AKIA|[^=:]+[=:] ?["']?""", value)[0]
    if prefix != "AKIA" and not _extract_digits(value[len(prefix) :]):
        return None
    return prefix + cipher.characters(
        value[len(prefix) :], [DIGITS, "abcdef", ascii_lowercase[6:]], "secret"
    )


# Regex and handler for each PII type. If several types match at the same position, the first takes precedence.
_PII_TYPES = {
    "email": (
        r"[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "secret": (
        r"AKIA[0-9A-Z]{16}"
        r"""|(?i:password|passwd|secret|token|api_?key) ?[=:] ?["']?[A-Za-z0-9_/+-]{8,2048}""",
        _pseudonymize_secret,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{1,4}){2,7})",
        _pseudonymize_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    "ip": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip_address),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        _pseudonymize_phone,
    ),
    "date": (
        rf"\d{{4}}-\d\d-\d\d|\d\d?\.\d\d?\.\d{{4}}|\d\d?/\d\d?/\d{{4}}|{_MONTH_PATTERN} \d\d?, \d{{4}}|\d\d? {_MONTH_PATTERN} \d{{4}}",
        _pseudonymize_date,
    ),
}

_ANY_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_TYPES.items()
).replace(r"\d", "[0-9]")

# A candidate must not be adjacent to a letter or digit, except that a time component may follow a date.
_CANDIDATE_PATTERN = re.compile(
    rf"(?<![^\W_])(?:{_ANY_PII_PATTERN})(?:(?![^\W_])|(?=T[0-9][0-9]:))"
)

# Every candidate contains this pattern. Most texts do not, so they can skip the full scan.
_PREFILTER_PATTERN = "[0-9@]|AKIA"


def _find_replacements(text: str, cipher: Feistel) -> Iterator[tuple[re.Match, str]]:
    """Yield each valid PII match and its pseudonym, from left to right.

    A candidate may fail validation only because it includes an adjacent number, such as a year before a card or
    an amount after an account. Failed matches are retried without their trailing groups, then from later offsets.
    """
    position = 0
    while match := _CANDIDATE_PATTERN.search(text, position):
        start = match.start()
        while (
            match
            and (pseudonym := _PII_TYPES[match.lastgroup][1](match[0], cipher)) is None
        ):
            match = _CANDIDATE_PATTERN.match(
                text, start, start + max(match[0].rfind(" "), 0)
            )
        if match:
            yield match, pseudonym
        position = match.end() if match else start + 1


def _pseudonymize_text(
    text: str, cipher: Feistel
) -> tuple[str | None, list[tuple[str, int, int]]]:
    parts = []
    findings = []
    prev_end = 0
    length_delta = 0
    for match, pseudonym in _find_replacements(text, cipher):
        findings.append((match.lastgroup, match.start() + length_delta, len(pseudonym)))
        parts += [text[prev_end : match.start()], pseudonym]
        prev_end = match.end()
        length_delta += len(pseudonym) - len(match[0])
    return "".join([*parts, text[prev_end:]]) if findings else None, findings


def pseudonymize(docs: DataFrame, key: bytes, *, reverse: bool = False) -> DataFrame:
    """Pseudonymize PII in each full ``text`` and add ``findings``: the kind, start and length of each pseudonym.

    Replaces valid payment cards, IBANs, social security numbers, phone numbers, IPv4 addresses, dates, email
    addresses and credentials. A pseudonym depends only on the key and the value, ignoring separators and case,
    so equal values stay linked across documents without a lookup table or shuffle. Only ASCII letters and
    digits change. In numeric date formats, days and months are zero-padded to two digits.

    Rows are processed independently, so duplicates are preserved and empty input gives empty output. Texts with
    no findings, including null and empty ones, are unchanged. An existing ``findings`` column is overwritten.

    Args:
        key: Secret key. Anyone who has it can restore the original values.
        reverse: Restore the values in texts that were pseudonymized with this key. If a pseudonym and an adjacent
            number happen to validate as a single value, it can only be restored using its span in ``findings``.
    """
    cipher = Feistel(key, inverse=reverse)

    def pseudonymize_batch(texts: pa.Array) -> Iterator[tuple]:
        for text, may_contain_pii in zip(
            texts, pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        ):
            yield (
                _pseudonymize_text(text.as_py(), cipher)
                if may_contain_pii
                else (None, [])
            )

    temp_col = unique_column_name(docs, "changed_text")
    schema = f"{temp_col} string, findings array<struct<kind: string, start: int, length: int>>"
    pseudonymized = with_struct_fields(
        docs, map_text_to_struct(schema, lambda: pseudonymize_batch)
    )
    return pseudonymized.withColumn("text", coalesce(temp_col, "text")).drop(temp_col)
