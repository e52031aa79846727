"""Tests with hard-coded expected results, independent of the library code and its reference SQL."""

from __future__ import annotations

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.small_programme import (
    UPLOAD_TIME,
    event,
    compute_message_id,
    make_survey_page,
    write_programme,
    visit,
    worker,
)
from tests.support import collect_dicts, collect_sorted_tuples
from visitledger.catalog import find_queries
from visitledger.settings import Settings

QUERIES = find_queries()


def test_exact_relaxed_and_orphaned_answers(spark, tmp_path, caplog):
    ada = visit("ADA", "2018-11-05")
    ben = visit("BEN", "2018-11-06")
    ben_follow_up = visit("BEN", "2018-11-20")
    unreported = visit("ADA", "2018-11-05", sender="20")
    forms = [
        (ada, "2018-11-05", True),
        (ben, "2018-11-07", False),
        (unreported, "x", True),
    ]
    pages = [
        make_survey_page(1, *forms),
        (7, None, None, "<html>"),
        (9, None, None, None),
    ]
    data_dir = write_programme(
        tmp_path,
        raw_messages=[ada, ben, ben_follow_up, visit("CY", "2018-11-08")],
        survey_pages=pages,
    )

    report_df = QUERIES["verification_report"](spark, data_dir)
    assert collect_sorted_tuples(
        report_df.select(
            "patient_name", "service_date", "match_pass", "visit_date", "provided_care"
        )
    ) == [
        ("ADA", date(2018, 11, 5), "exact", date(2018, 11, 5), True),
        ("BEN", date(2018, 11, 6), "none", None, None),
        ("BEN", date(2018, 11, 6), "relaxed", date(2018, 11, 7), False),
        ("BEN", date(2018, 11, 20), "none", None, None),
        ("BEN", date(2018, 11, 20), "relaxed", date(2018, 11, 7), False),
        ("CY", date(2018, 11, 8), "none", None, None),
    ]
    assert collect_sorted_tuples(
        QUERIES["survey_orphans"](spark, data_dir).select("workerphone", "patient")
    ) == [("20", "ADA")]
    assert "unreadable survey pages: 7, 9" in caplog.text


@pytest.mark.parametrize(
    ("hour", "reported", "orphaned"),
    [(0, ["03", "04"], ["02"]), (3, ["04"], ["02", "03"])],
)
def test_lookback_window_starts_at_exact_timestamp(
    spark, tmp_path, hour, reported, orphaned
):
    visits = {day: visit(day, f"2018-11-{day}") for day in ("02", "03", "04")}
    forms = [(submission, f"2018-11-{day}", True) for day, submission in visits.items()]
    data_dir = write_programme(
        tmp_path,
        raw_messages=list(visits.values()),
        survey_pages=[make_survey_page(1, *forms)],
    )
    settings = Settings(run_time=datetime(2018, 12, 1, hour), report_weeks=4)
    report_rows = collect_dicts(
        QUERIES["verification_report"](spark, data_dir, settings)
    )
    orphan_rows = collect_dicts(QUERIES["survey_orphans"](spark, data_dir, settings))
    assert sorted(row["patient_name"] for row in report_rows) == reported
    assert sorted(row["patient"] for row in orphan_rows) == orphaned


def test_payroll_uses_point_in_time_roster_for_each_period(spark, tmp_path):
    rows = [worker(1, "10", treat=2), worker(2, "20", treat=0)]
    rows += [worker(3, "10", 1, "6", file_id=4), worker(4, "30", file_id=4)]
    data_dir = write_programme(
        tmp_path,
        later_uploads=[(4, "chw_database/b", datetime(2018, 3, 1))],
        roster_rows=rows,
        raw_messages=[
            visit(phone, f"2018-0{month}-10", phone)
            for phone in ("10", "20", "30")
            for month in (1, 2)
        ],
    )
    february = date(2018, 2, 1)
    march = date(2018, 3, 1)
    assert collect_sorted_tuples(QUERIES["payroll_as_rostered"](spark, data_dir)) == [
        ("supervisor", "5", february, 10_000, 3, 2, None),
        ("supervisor", "5", march, 11_000, 1, 3, None),
        ("supervisor", "6", march, 12_000, 1, 1, None),
        ("worker", "10", february, 12_000, 1, 2, 1),
        ("worker", "10", march, 10_000, 1, 1, 4),
        ("worker", "20", february, 10_000, 1, 0, 1),
        ("worker", "30", february, 11_000, 1, 3, 4),
        ("worker", "30", march, 11_000, 1, 3, 4),
    ]
    replaced_at = datetime(2018, 3, 1)
    history_df = QUERIES["roster_history"](spark, data_dir)
    assert collect_sorted_tuples(
        history_df.select("reporting_number", "treat", "valid_from", "valid_to")
    ) == [
        ("10", 1, replaced_at, None),
        ("10", 2, UPLOAD_TIME, replaced_at),
        ("20", 0, UPLOAD_TIME, replaced_at),
        ("30", 3, replaced_at, None),
    ]


def test_incremental_enrichment_returns_only_inserts_and_updates(spark, tmp_path):
    unchanged = visit("ADA", "2018-11-01")
    called = visit("BEN", "2018-11-02")
    renumbered = visit("CY", "2018-11-03", sender="20")
    new = visit("DEE", "2018-11-25")
    data_dir = write_programme(
        tmp_path,
        raw_messages=[unchanged, called, renumbered, new, (None, *unchanged[1:])],
        call_events=[
            event("called", called, datetime(2018, 11, 26)),
            event("attempted", new, UPLOAD_TIME),
        ],
        later_uploads=[(4, "number_changes/b", datetime(2018, 11, 24))],
        crosswalk_rows=[(1, 4, 20, 21)],
    )
    changes_df = QUERIES["incremental_enrichment"](spark, data_dir)
    assert set(
        collect_sorted_tuples(
            changes_df.select(
                "message_id",
                "action",
                "changed_columns",
                "old_payment_phone",
                "attempted",
            )
        )
    ) == {
        (compute_message_id(called), "updated", "called", "10", False),
        (compute_message_id(renumbered), "updated", "payment_phone", "20", False),
        (compute_message_id(new), "inserted", None, None, True),
    }


def test_erasure_redacts_only_non_consenting_patient_in_all_stores(spark, tmp_path):
    ada = visit("ADA", "2018-11-05")
    name_variant = visit("a.da", "2018-11-09", phone="+1 700 000 001")
    same_name = visit("ADA", "2018-11-05", phone="0700000002")
    same_phone = visit("BEN", "2018-11-05")
    payload = {
        "note": '"patientName": "x"',
        "patientName": 'A"DA',
        "patientPhone": "0700000001",
        "n": 1,
    }
    data_dir = write_programme(
        tmp_path,
        raw_messages=[ada, ada, name_variant, same_name, same_phone],
        call_events=[event("called", ada), ("noConsent", None, None, None)],
        legacy_messages=[
            {"legacy_id": "1", "original_entry": name_variant, "no_consent": True}
        ],
        survey_pages=[
            make_survey_page(
                1, (ada, "2018-11-05", True), (same_phone, "2018-11-05", True)
            )
        ],
        queue_entries=[(1, "East", json.dumps(payload)), (2, "East", "{")],
    )
    erasure_df = QUERIES["patient_erasure"](
        spark, data_dir, output_dir=str(tmp_path / "out")
    )
    assert collect_sorted_tuples(
        erasure_df.groupBy("store", "patient_name", "patient_phone", "erased").count()
    ) == [
        ("events", None, None, False, 1),
        ("events", None, None, True, 1),
        ("legacy", None, None, True, 1),
        ("messages", "ADA", "0700000002", False, 1),
        ("messages", "BEN", "0700000001", False, 1),
        ("messages", None, None, True, 3),
        ("queues", None, None, False, 1),
        ("queues", None, None, True, 1),
        ("survey", "BEN", "0700000001", False, 1),
        ("survey", None, None, True, 1),
    ]
    [archive_path] = (tmp_path / "out").glob("archived_queues-*")
    redacted, malformed = (
        row[2] for row in collect_sorted_tuples(pq.read_table(archive_path))
    )
    assert (
        json.loads(redacted) == payload | {"patientName": None, "patientPhone": None}
        and malformed == "{"
    )


def test_research_release_generalizes_or_suppresses_small_groups(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "visitledger")
    large_group = [
        visit(name, day) for name in "ABCDE" for day in ("2018-03-05", "2018-03-06")
    ]
    small_groups = [
        visit(name, "2018-03-07", code=code) for name, code in zip("ABCDE", "BBCCD")
    ]
    single_patient_group = [visit("A", f"2018-04-0{day}") for day in range(1, 8)]
    no_consent_visit = visit("F", "2018-03-05")
    messages = [*large_group, *small_groups, *single_patient_group, no_consent_visit]
    data_dir = write_programme(
        tmp_path,
        raw_messages=messages,
        call_events=[event("noConsent", no_consent_visit)],
    )
    release_df = QUERIES["research_release"](
        spark, data_dir, secret="made up for the test"
    )
    assert collect_sorted_tuples(
        release_df.groupBy("masked", "chw_district", "chw_area", "code").count()
    ) == [
        (0, "East", "Hill", "A", 10),
        (3, None, None, None, 5),
    ]
    assert [
        release_df.select(token).distinct().count()
        for token in ("worker_token", "patient_token")
    ] == [2, 10]
    assert "Released 15 visits and withheld 7" in caplog.text


def test_export_catch_up_offers_missed_payrolls_only_when_complete(spark, tmp_path):
    data_dir = write_programme(
        tmp_path, raw_messages=[visit("ADA", "2018-10-05"), visit("BEN", "2018-11-30")]
    )
    first_run = datetime(2018, 11, 30, 2)
    last_run = datetime(2018, 12, 1, 2)
    exports_df = QUERIES["export_catch_up"](
        spark, data_dir, run_times=[first_run, last_run]
    )
    assert collect_sorted_tuples(
        exports_df.filter("export_name = 'workers'").drop("export_name")
    ) == [
        ("final", first_run, 1, 11_000, False),
        ("final", last_run, 2, 22_000, True),
        ("stopped", first_run, 1, 11_000, True),
    ]


def test_suspicion_propagates_through_shared_patient_phone(spark, tmp_path):
    denied = visit("ADA", "2018-11-05")
    messages = [
        denied,
        visit("BEN", "2018-11-05", sender="20"),
        visit("CY", "2018-11-05", "30", phone="0700000009"),
    ]
    data_dir = write_programme(
        tmp_path,
        raw_messages=messages,
        roster_rows=[worker(1, "10"), worker(2, "20"), worker(3, "30")],
        survey_pages=[make_survey_page(1, (denied, "2018-11-05", False))],
    )
    assert collect_sorted_tuples(QUERIES["suspicion_spread"](spark, data_dir)) == [
        ("10", 1, 0.75),
        ("20", 0, 0.25),
        ("30", 0, 0),
    ]


def test_sheet_validation_reports_each_error(spark, tmp_path):
    data_dir = write_programme(
        tmp_path,
        roster_rows=[
            worker(1, "10"),
            worker(2, "11"),
            worker(3, "20", 4, "nobody"),
            {"row_id": 4, "file_id": 1},
        ],
        endline_rows=[(1, 2, "10", "2018-02-30"), (2, 2, "10", "2018-03-01")],
        crosswalk_rows=[
            (1, 3, 10, 11),
            (2, 3, 30, 31),
            (3, 3, 31, 32),
            (4, 3, 40, None),
        ],
    )
    blank_row_errors = [
        "bad_arm",
        "bad_date",
        "no_district",
        "no_number",
        "no_supervisor",
    ]
    assert collect_sorted_tuples(QUERIES["sheet_validation"](spark, data_dir)) == [
        ("crosswalk", 2, "chained"),
        ("crosswalk", 4, "no_number"),
        ("endline", 1, "bad_date"),
        ("roster", 1, "superseded"),
        ("roster", 3, "bad_arm"),
        ("roster", 3, "no_supervisor"),
        *(("roster", 4, error) for error in blank_row_errors),
    ]


def test_approx_heavy_phones_returns_only_heavy_hitters(spark, tmp_path):
    messages = [
        visit(
            "A",
            "2018-11-05",
            "relay" if n < 300 else f"s{n}",
            "0" if n < 5 else f"p{n}",
        )
        for n in range(1000)
    ]
    heavy_hitters_df = QUERIES["approx_heavy_phones"](
        spark, write_programme(tmp_path, raw_messages=messages)
    )
    assert collect_sorted_tuples(heavy_hitters_df) == [
        ("patient", "0", 5, 1000),
        ("sender", "relay", 300, 1000),
    ]


def test_near_duplicate_report_inflates_payment_and_period_report_count(
    spark, tmp_path
):
    messages = [
        visit("ADA", "2018-10-05"),
        visit("A.DA", "2018-10-05"),
        visit("BEN", "2018-10-06", sender="20"),
    ]
    data_dir = write_programme(tmp_path, raw_messages=messages)
    due_date = date(2018, 11, 1)
    overpayments_df = QUERIES["duplicate_visit_overpayments"](spark, data_dir)
    assert collect_sorted_tuples(
        overpayments_df.select(
            "role", "number", "payment_due", "payment", "corrected_payment"
        )
    ) == [
        ("supervisor", "5", due_date, 13_000, 12_000),
        ("worker", "10", due_date, 12_000, 11_000),
    ]
    assert collect_sorted_tuples(QUERIES["cap_stopping_rates"](spark, data_dir)) == [
        (3, 1, 1, 2, 0.5, False),
        (3, 2, 1, 1, 1, False),
    ]
