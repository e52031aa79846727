"""Widely shared phones (hot keys) use a separate code path, which must not change the matched worker."""

from __future__ import annotations

from random import Random

import pytest

from tests.support import create_df, collect_sorted_tuples
from visitledger.plans.integrity.strangers import match_senders_to_workers


@pytest.mark.parametrize("crowd", [1, 6, 1000])
def test_likely_worker_matches_brute_force_result(spark, crowd):
    rng = Random(1)
    phones = {
        f"{prefix}{index:02}": {
            *rng.sample(range(1, 5), rng.randint(0, 3)),
            *rng.sample(range(5, 160), 2),
        }
        for prefix in "ws"
        for index in range(40)
    }
    rows = [
        {
            "payment_phone": person,
            "rostered": person.startswith("w"),
            "patient_phone": f"07{phone:08}",
        }
        for person, phone_set in phones.items()
        for phone in phone_set
    ]

    def find_best_match(sender: str) -> tuple:
        neg_overlap, worker = min(
            (-len(phones[sender] & phone_set), person)
            for person, phone_set in phones.items()
            if person >= "w"
        )
        return sender, worker if neg_overlap else None, -neg_overlap

    schema = "payment_phone string, rostered boolean, patient_phone string, report_time timestamp_ntz"
    matches_df = match_senders_to_workers(create_df(spark, rows * 2, schema), crowd)
    assert collect_sorted_tuples(
        matches_df.select("payment_phone", "likely_worker", "shared_phones")
    ) == [find_best_match(person) for person in sorted(phones) if person < "w"]
