from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpus import create_texts_df, with_conflicting_columns
from tests.support import collect_dicts
from visitledger.llm.license_expressions import (
    RESTRICTION_SCORES,
    MalformedExpression,
    evaluate,
    to_postfix,
)
from visitledger.llm.licenses import scan_licenses

# Synthetic test cases: (text, expected labels, effective license, license category).
CASES = [
    (None, [], None, None),
    ("", [], None, None),
    ("a permit license; acc by", [], None, None),
    ("All Rights\nReserved", ["reserved"], "reserved", "reserved"),
    ("All rights reserved. MIT License.", ["mit", "reserved"], "mit", "permissive"),
    ("CC BY-NC 4.0", ["cc-by", "cc-by-nc"], "cc-by-nc", "limited-use"),
    ("GNU Lesser General Public License", ["gpl", "lgpl"], "lgpl", "weak-copyleft"),
    (
        "é /* SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT */",
        ["cc-by", "cc-by-nc", "mit"],
        "mit",
        "permissive",
    ),
    (
        "SPDX-License-Identifier: ISC\n<!-- spdx-license-identifier: GPL-2.0+ -->",
        ["gpl", "isc"],
        "gpl-2.0+",
        "copyleft",
    ),
    ("SPDX-License-Identifier: (MIT OR", ["malformed-tag"], "malformed-tag", "unknown"),
    ("word " * 300_000 + "Apache License", ["apache"], "apache", "permissive"),
]


def test_detects_license_notices_and_spdx_tags(spark):
    docs = create_texts_df(spark, [text for text, *_ in CASES])
    scanned_df = scan_licenses(
        with_conflicting_columns(docs.union(docs), "Score", "labels", "base")
    ).orderBy("doc_id")
    rows = collect_dicts(scanned_df)
    assert (
        rows[::2] == rows[1::2]
        and "Score" not in scanned_df.columns
        and rows[0]["base"] == "clutter"
    )
    assert [
        (row["text"], row["labels"], row["license"], row["terms"]) for row in rows[::2]
    ] == CASES
    assert all(row["score"] == RESTRICTION_SCORES.get(row["terms"], 0) for row in rows)
    assert rows[-1]["notices"] == [
        {"phrase": "apache license", "label": "apache", "word": 300_000}
    ]


def test_spdx_operator_precedence():
    assert to_postfix("A OR B AND C WITH D or E") == "a b c d with and or e or".split()
    terms, families = evaluate("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT")
    assert (terms.kind, families) == ("weak-copyleft", {"gpl", "mit"})


def test_random_expressions_match_boolean_evaluation():
    rng = Random(1)

    def generate_expression(depth: int) -> str:
        if depth == 0:
            return rng.choice(["mit", "gpl"])
        expression = f"{generate_expression(depth - 1)} {rng.choice(['and', 'or'])} {generate_expression(rng.randrange(depth))}"
        return rng.choice([expression, f"({expression})"])

    for text in (generate_expression(4) for _ in range(300)):
        assert (evaluate(text)[0].kind == "permissive") == eval(
            text, {"mit": True, "gpl": False}
        )


@pytest.mark.parametrize(
    "text", ["", "()", "MIT ISC", "MIT AND", "OR MIT", "(MIT", "MIT)", "MIT (ISC)"]
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpression):
        evaluate(text)
