"""End-to-end tests from landing files to payments published through the CLI. All people are fictional."""

from __future__ import annotations

import csv
import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import collect_dicts, collect_sorted_tuples
from visitledger.cli import main
from visitledger.jobs.importing import import_landing_tables
from visitledger.plans.reports.enrichment import ENRICHED_COLUMNS, enriched_messages
from visitledger.sources.schemas import TABLE_SCHEMAS
from visitledger.sources.tables import SchemaMismatch, Tables

SENT = datetime(2018, 3, 1, 12)
SUBMISSION = {
    "Report_Date": {"$date": "2018-03-01T12:00:00.000Z"},
    "Sender_Phone_Number": "999100",
    "Service_Date": "28/2/2018",
    "Patient_Name": "Tala Vox",
    "Patient_Phone_Number": "0700",
    "Service_Code": "b",
}
ROSTER_HEADER = (
    "z08_2,chw_name,training_date,contact_number,phone_ps,treat,chw_district"
)
LANDING_FILES = {
    "raw_messages/part.json": json.dumps(SUBMISSION),
    "call_events/part.json": json.dumps(
        {"event": "called", "event_time": {"$date": 0}, "record": {"_id": "m"}}
    ),
    "legacy_messages/part.json": "\n".join(
        map(
            json.dumps,
            [
                {
                    "_id": {"$oid": "a1"},
                    "originalEntry": SUBMISSION,
                    "serviceDate": "1.2.2018",
                    "noConsent": True,
                },
                {
                    "_id": "b2",
                    "serviceDate": {"$date": 86_400_000},
                    "attempts": [{"$date": 0}, None],
                },
            ],
        )
    ),
    "survey_pages/2018-05-08/1.json": "<html>",
    "survey_pages/2018-05-01/1.json": '{"items": []}',
    "sheets/chw_database/z older.csv": f"{ROSTER_HEADER}\n999100,Old,1.1.18,1,7,0,East\n",
    "sheets/chw_database/roster [final].csv": (
        f'q1.2,code,{ROSTER_HEADER}\nx,x,999100,Twice,1.1.18,1,7,0,East\nyes,c9,999100,"Ori,\nLun",1.1.18,1,07,2.0,East'
    ),
    "sheets/number_changes/changes.csv": "old_number,last_number\n999100.0,999200\nunknown,\n",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("import")
    for minute, (name, text) in enumerate(LANDING_FILES.items(), 1):
        path = root / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
        os.utime(path, (60 * minute, 60 * minute))
    import_landing_tables(spark, str(root / "landing"), str(root / "data"))
    return str(root / "data")


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr("visitledger.cli.build_session", lambda **_: spark)
    return main


def test_imported_tables_match_declared_schemas(spark, data_dir):
    for name in TABLE_SCHEMAS:
        Tables(spark, data_dir).read_checked(name)


def test_read_checked_raises_on_schema_mismatch(spark, tmp_path):
    spark.range(1).selectExpr("id AS sender_phone_number").write.parquet(
        str(tmp_path / "raw_messages.parquet")
    )
    with pytest.raises(
        SchemaMismatch, match="report_date .* missing; sender_phone_number .* bigint"
    ):
        Tables(spark, str(tmp_path)).read_checked("raw_messages")


def test_import_preserves_nested_fields_and_mixed_date_types(spark, data_dir):
    tables = Tables(spark, data_dir)
    [submission] = collect_dicts(tables.read("raw_messages"))
    assert tuple(submission.values()) == (
        SENT,
        "999100",
        "28/2/2018",
        "Tala Vox",
        "0700",
        "b",
    )
    events_df = tables.read("call_events").select(
        "event", "event_time", "record.message_id", "updates"
    )
    assert collect_sorted_tuples(events_df) == [
        ("called", datetime(1970, 1, 1), "m", None)
    ]
    assert collect_sorted_tuples(tables.read("legacy_messages")) == [
        ("a1", submission, None, "1.2.2018", None, None, True, None),
        (
            "b2",
            None,
            None,
            None,
            datetime(1970, 1, 2),
            None,
            None,
            [datetime(1970, 1, 1), None],
        ),
    ]


def test_survey_pages_are_numbered_in_fetch_order(spark, data_dir):
    assert collect_sorted_tuples(Tables(spark, data_dir).read("survey_pages")) == [
        (1, datetime(2018, 5, 8), datetime(2018, 5, 15), "<html>"),
        (2, datetime(2018, 5, 1), datetime(2018, 5, 8), '{"items": []}'),
    ]


def test_extra_roster_columns_pass_through_except_private_contact_number(
    spark, data_dir
):
    [report] = collect_dicts(enriched_messages(spark, data_dir))
    assert (report["payment_phone"], report["worker_name"], report["code"]) == (
        "999200",
        "Ori,\nLun",
        "B",
    )
    extra_columns = {
        name: value for name, value in report.items() if name not in ENRICHED_COLUMNS
    }
    assert extra_columns == {"q1.2": "yes", "roster_code": "c9"}


def test_default_job_is_payments(command_line, data_dir, tmp_path):
    command_line(
        [
            "job",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--run-time",
            "2018-04-01T02:00",
        ]
    )

    def read_csv_rows(name: str) -> list[list[str]]:
        [part_file] = Path(tmp_path, f"{name}-2018-04-01_02-00-00").glob("*.csv")
        return list(csv.reader(part_file.read_text().splitlines()))

    header = ["number", "payment", "reports", "payment_due"]
    assert read_csv_rows("workers") == [header, ["999200", "12000", "1", "2018-03-02"]]
    assert read_csv_rows("supers") == [header, ["7", "10000", "1", "2018-03-02"]]


def test_invalid_setting_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--data", "in", "--output", "out", "--target-rate", "7"])
    assert "target_rate must lie between 0 and 1" in capsys.readouterr().err
