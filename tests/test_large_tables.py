"""Test what jobs write and shuffle on the large-table code paths. All people and numbers are fictional."""

from __future__ import annotations

import json

import pytest

from tests.small_programme import (
    event,
    compute_message_id,
    make_survey_page,
    write_programme,
    visit,
)
from tests.support import collect_sorted_tuples
from visitledger.jobs.report_store import incremental_enrichment
from visitledger.jobs.research import k_anonymize, research_release
from visitledger.plans.reports.enrichment import Programme
from visitledger.plans.verification.answers import clean_survey
from visitledger.plans.verification.linkage import reports_with_verdicts

pytestmark = pytest.mark.usefixtures("no_broadcast")


def test_called_flag_requires_exact_message_id_match(spark, tmp_path):
    ada = visit("ADA", "2018-03-05")
    ben = visit("BEN", "2018-03-05")
    malformed_id_events = [
        ("called", ben[0], (message_id, *ben), None)
        for message_id in (
            compute_message_id(ben).upper(),
            f"{compute_message_id(ben)}\n",
            "",
        )
    ]
    data_dir = write_programme(
        tmp_path,
        raw_messages=[ada, ada, ben],
        call_events=[event("called", ada), *malformed_id_events],
    )
    reports_df = Programme(spark, data_dir).reports(patients=True, calls=True)
    assert collect_sorted_tuples(reports_df.select("called", "message_id")) == [
        (False, compute_message_id(ben)),
        (True, compute_message_id(ada)),
    ]


def test_incremental_enrichment_does_not_rewrite_unchanged_reports(
    spark, tmp_path, written
):
    old_visits = [visit(f"P{i}", "2018-03-05") for i in range(50)]
    new_visit = visit("NEW", "2018-11-25")
    changes_df = incremental_enrichment(
        spark, write_programme(tmp_path, raw_messages=[*old_visits, new_visit])
    )
    assert collect_sorted_tuples(changes_df.select("message_id", "action")) == [
        (compute_message_id(new_visit), "inserted")
    ]
    assert [table.rows for table in written if table.rows > 10] == [50]


def test_k_anonymize_materializes_only_visits_in_small_groups(spark, written):
    visits_df = spark.range(1005).selectExpr(
        "string(id) AS patient",
        "1 AS treat",
        "DATE '2018-03-01' AS service_month",
        "if(id < 5, string(id), 'Hill') AS chw_area",
        "'East' AS chw_district",
        "string(NULL) AS code",
    )
    assert collect_sorted_tuples(
        k_anonymize(visits_df, 5).groupBy("masked", "chw_area").count()
    ) == [(0, "Hill", 1000), (1, None, 5)]
    assert max(table.rows for table in written) == 5


def test_only_surveyed_reports_are_joined_to_verdicts(spark, tmp_path, written, capsys):
    submissions = [visit(f"P{i}", "2018-03-05") for i in range(50)]
    data_dir = write_programme(
        tmp_path,
        raw_messages=submissions,
        survey_pages=[make_survey_page(1, (submissions[0], "2018-03-05", False))],
    )
    reports_df = Programme(spark, data_dir).reports(patients=True)
    verdicts_df = reports_with_verdicts(
        reports_df, clean_survey(spark, data_dir), "code"
    )
    assert collect_sorted_tuples(verdicts_df) == sorted(
        (compute_message_id(row), "A", False if row == submissions[0] else None)
        for row in submissions
    )
    assert [table.rows for table in written if "confirmed" in table.columns] == [1]
    verdicts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_release_materializes_reports_once_and_counts_without_scanning_output(
    spark, tmp_path, written, scans, caplog
):
    caplog.set_level("INFO", "visitledger")
    submissions = [
        visit(letter * length, "2018-03-05")
        for letter in "ABCDE"
        for length in range(1, 11)
    ]
    unnamed_visit = visit(None, "2018-03-05")
    undated_visit = (None, "10", None, "F", None, None)
    singleton_visit = visit("G", "2018-04-05")
    data_dir = write_programme(
        tmp_path / "data",
        raw_messages=[
            *submissions,
            submissions[0],
            unnamed_visit,
            undated_visit,
            singleton_visit,
        ],
        survey_pages=[make_survey_page(1, (submissions[0], "2018-03-05", False))],
    )
    release_df = research_release(spark, data_dir, secret="made up for the test")
    intermediate_table, published_table = (
        table for table in written if table.rows > 50
    )
    assert {
        scan_count
        for file, scan_count in scans.items()
        if intermediate_table.path in file
    } == {5}
    assert not any(published_table.path in file for file in scans)
    assert collect_sorted_tuples(release_df.groupBy("confirmed").count()) == [
        (False, 1),
        (None, 50),
    ]
    assert "Released 51 visits and withheld 1" in caplog.text


@pytest.mark.parametrize("patients", ["", "ABCDE"])
def test_release_rerun_logs_same_counts_even_for_empty_input(
    spark, tmp_path, caplog, patients
):
    caplog.set_level("INFO", "visitledger")
    data_dir = write_programme(
        tmp_path / "data", raw_messages=[visit(name, "2018-03-05") for name in patients]
    )
    for _ in range(2):
        research_release(
            spark,
            data_dir,
            output_dir=str(tmp_path / "out"),
            secret="made up for the test",
        )
    assert caplog.text.count(f"Released {len(patients)} visits and withheld 0") == 2
