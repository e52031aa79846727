from __future__ import annotations

from functools import reduce
from operator import and_
from random import Random

import pytest

from tests.llm.corpus import create_texts_df, with_conflicting_columns
from tests.support import create_df, collect_dicts, collect_sorted_tuples
from visitledger.llm.quality_ledger import (
    POLICIES,
    RULES,
    ablate_rules,
    apply_policy,
    build_ledger,
    rule_mask,
)

# A synthetic clean text and corrupted variants, keyed by the rule each one violates.
WORDS = "The ferry left before dawn and nobody on the quay could say when it would come back again.".split()
CLEAN_TEXT = " ".join(WORDS)
FAILING_TEXT_BY_RULE = {
    "too_few_words": None,
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbols": "# ".join(WORDS),
    "repeated_lines": CLEAN_TEXT + "\nHome" * 4,
    "odd_word_length": " ".join(word * 5 for word in WORDS),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(f"{word}123456" for word in WORDS),
    "bullet_list": f"- {CLEAN_TEXT}",
    "trailing_off": f"{CLEAN_TEXT}.. \r",
    "placeholder_text": f"Lorem ipsum {CLEAN_TEXT}",
}


def test_rules_flag_violations_and_policies_apply_to_persisted_ledger(spark, tmp_path):
    docs = create_texts_df(spark, [CLEAN_TEXT, *FAILING_TEXT_BY_RULE.values()])
    build_ledger(
        with_conflicting_columns(docs.union(docs), "n_words", "failure_bits"),
        str(tmp_path / "ledger"),
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    failed_rules = [
        row[1]
        for row in collect_sorted_tuples(
            apply_policy(ledger_df).select("doc_id", "failed_rules")
        )
    ]
    assert (
        failed_rules[::2]
        == failed_rules[1::2]
        == [[], *([rule] for rule in FAILING_TEXT_BY_RULE)]
    )
    assert [
        apply_policy(ledger_df, version).filter("kept").count() for version in POLICIES
    ] == [18, 2, 0]


@pytest.mark.parametrize("version", POLICIES)
def test_ablations_match_toggling_each_rule_in_policy(spark, version):
    rng = Random(version)
    failed_rules = [rng.sample(list(RULES)[:-1], rng.randint(0, 3)) for _ in range(200)]
    rows = [(rule_mask(rules), rng.randrange(99)) for rules in failed_rules]
    ablations = collect_dicts(
        ablate_rules(
            create_df(spark, rows, "failure_bits bigint, n_words bigint"), version
        )
    )
    policy_mask = rule_mask(POLICIES[version])
    assert sorted(row["rule"] for row in ablations) == sorted(RULES)
    for row in ablations:
        rule_bit = rule_mask([row["rule"]])
        affected_word_counts = [
            num_words
            for mask, num_words in rows
            if bool(mask & policy_mask) != bool(mask & (policy_mask ^ rule_bit))
        ]
        failure_masks = [mask for mask, _ in rows if mask & rule_bit]
        assert (row["enforced"], row["failing_docs"]) == (
            bool(policy_mask & rule_bit),
            len(failure_masks),
        )
        assert (row["decided_docs"], row["decided_words"]) == (
            len(affected_word_counts),
            sum(affected_word_counts),
        )
        assert row["implied_bits"] == (
            reduce(and_, failure_masks) if failure_masks else None
        )
