"""Test the enrichment rules on a dataset small enough to verify by hand. All people are fictional."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import collect_dicts, write_tables
from visitledger.plans.reports.enrichment import enriched_messages

REPORT_TIME = datetime(2018, 2, 27, 13, 8)

# Each case is (patient, sender, report time, raw service date, expected fields of the enriched report).
CASES = [
    (
        "PLAIN",
        "20",
        REPORT_TIME,
        "10.02.2018",
        {"service_date": date(2018, 2, 10), "training": False, "invalid": False},
    ),
    (
        "NO SUCH DAY",
        "20",
        REPORT_TIME,
        "29.02.2018",
        {"service_date": REPORT_TIME.date()},
    ),
    ("FUTURE", "20", REPORT_TIME, "28.02.2018", {"service_date": REPORT_TIME.date()}),
    (
        "BEFORE TRAINING",
        "20",
        REPORT_TIME,
        "31.12.2017",
        {"service_date": REPORT_TIME.date(), "training": False},
    ),
    (
        "ON TRAINING DAY",
        "20",
        REPORT_TIME,
        "1.1.2018",
        {"service_date": date(2018, 1, 1), "training": True},
    ),
    (
        "NO TIME",
        "20",
        None,
        "soon",
        {"service_date": None, "training": False, "invalid": False},
    ),
    (
        "OLD NUMBER",
        "10",
        REPORT_TIME,
        "1.2.2018",
        {"payment_phone": "11", "worker_name": "Ila", "training": False},
    ),
    (
        "ONE HOP ONLY",
        "11",
        REPORT_TIME,
        "1.2.2018",
        {"payment_phone": "12", "worker_name": None, "training": True},
    ),
    ("AT ENDLINE", "10", datetime(2019, 1, 1), "1.12.2018", {"invalid": True}),
    (
        "STRANGER",
        "77",
        REPORT_TIME,
        "1.1.1999",
        {"payment_phone": "77", "service_date": date(1999, 1, 1), "training": True},
    ),
    (
        "NO SENDER",
        None,
        REPORT_TIME,
        "1.2.2018",
        {"payment_phone": None, "training": True, "called": False},
    ),
    ("SENT BY TWO", "20", REPORT_TIME, "2.2.2018", {"sender_phone": "20", "treat": 3}),
]


@pytest.fixture(scope="module")
def enriched(spark, tmp_path_factory) -> list[dict]:
    submissions = [
        (sent_at, sender, raw_date, patient, "0700", "a")
        for patient, sender, sent_at, raw_date, _ in CASES
    ]
    later_duplicates = [
        (sent_at, "10", "2.2.2018", "sent by two", "0700", "A")
        for sent_at in (REPORT_TIME.replace(hour=14), None)
    ]
    sheet_keys = ["chw_database/r", "end-dates/e", "number_changes/n"]
    tables = {
        "raw_messages": later_duplicates + submissions + submissions[:1],
        "sheet_files": [
            (file_id, key, REPORT_TIME) for file_id, key in enumerate(sheet_keys, 1)
        ],
        "roster_rows": [
            (1, 1, "10", "Ila", "1.1.18", None, "5", 0, "East", None),
            (2, 1, "20", "Oru", "1.1.18", None, "5", 1, "East", None),
            (3, 1, "20", "Oru", "1.1.18", None, "5", 3, "East", None),
        ],
        "endline_rows": [(1, 2, "10", "2019-01-01")],
        "crosswalk_rows": [(1, 3, 10, 11), (2, 3, 11, 12)],
    }
    return collect_dicts(
        enriched_messages(
            spark, write_tables(tmp_path_factory.mktemp("enrichment"), tables)
        )
    )


def test_each_report_appears_once(enriched):
    assert sorted(report["patient_name"] for report in enriched) == sorted(
        case[0] for case in CASES
    )


@pytest.mark.parametrize(
    ("patient", "expected"), [(case[0], case[-1]) for case in CASES]
)
def test_applies_enrichment_rule(enriched, patient, expected):
    [report] = [report for report in enriched if report["patient_name"] == patient]
    assert {name: report[name] for name in expected} == expected
