"""Parse SPDX license expressions and score how much they restrict reuse."""

from __future__ import annotations

import re
from typing import NamedTuple

# Restrictiveness of each license category, from 0 (least) to 1 (most).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "permissive": 0.1,
    "weak-copyleft": 0.4,
    "copyleft": 0.6,
    "limited-use": 0.8,
    "unknown": 0.9,
    "reserved": 1.0,
}

# SPDX identifier families by license category. The longest matching prefix applies.
_FAMILIES = {
    "public-domain": ("cc0", "unlicense", "0bsd"),
    "permissive": ("mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"),
    "weak-copyleft": ("lgpl", "mpl", "epl", "cddl"),
    "copyleft": ("gpl", "agpl", "gfdl", "eupl", "cc-by-sa"),
    "limited-use": ("cc-by-nc", "cc-by-nd", "busl", "sspl"),
    "reserved": ("reserved",),
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class MalformedExpression(ValueError):
    """Raised when a license expression cannot be parsed."""


class LicenseTerms(NamedTuple):
    """The effective license and its category, assuming the least restrictive option of every choice."""

    license: str
    kind: str

    @property
    def rank(self) -> tuple[float, str]:
        return RESTRICTION_SCORES[self.kind], self.license


def classify_license(identifier: str) -> tuple[str, str]:
    """Return the family and category of a lowercase identifier, e.g. ``gpl`` and ``copyleft`` for ``gpl-3.0+``."""
    stem = identifier.rstrip("+") + "-"
    matches = [
        (name, kind)
        for kind, names in _FAMILIES.items()
        for name in names
        if stem.startswith(name + "-")
    ]
    return max(matches, key=lambda match: len(match[0]), default=("other", "unknown"))


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to lowercase tokens in postfix order using the shunting-yard algorithm."""
    output = []
    operator_stack = []
    expect_operand = True
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if expect_operand == (token in _PRECEDENCE or token == ")"):
            raise MalformedExpression(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise MalformedExpression("unopened bracket")
            operator_stack.pop()
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        else:
            output.append(token)
            expect_operand = False
    if expect_operand or "(" in operator_stack:
        raise MalformedExpression("unfinished expression")
    return output + operator_stack[::-1]


def evaluate(expression: str) -> tuple[LicenseTerms, set[str]]:
    """Return the effective terms of an expression and the license families it references.

    ``OR`` selects the less restrictive operand and ``AND`` the more restrictive one, with ties broken by
    identifier. A ``WITH`` exception downgrades copyleft to weak copyleft.
    """
    stack: list[tuple[LicenseTerms, set[str]]] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            family, kind = classify_license(token)
            stack.append((LicenseTerms(token, kind), {family}))
            continue
        (right, right_families), (left, left_families) = stack.pop(), stack.pop()
        if token == "with":
            kind = "weak-copyleft" if left.kind == "copyleft" else left.kind
            stack.append(
                (
                    LicenseTerms(f"{left.license} with {right.license}", kind),
                    left_families,
                )
            )
        else:
            choose = min if token == "or" else max
            stack.append(
                (
                    choose(left, right, key=lambda terms: terms.rank),
                    left_families | right_families,
                )
            )
    return stack.pop()
