"""Builders for programme datasets small enough to verify by hand. All people and numbers are fictional."""

from __future__ import annotations

import json
from datetime import datetime
from hashlib import md5
from pathlib import Path

from tests.support import write_tables

UPLOAD_TIME = datetime(2018, 1, 1)


def worker(
    row_id: int,
    phone: str,
    treat: int | None = 3,
    supervisor: str = "5",
    file_id: int = 1,
) -> tuple:
    return (
        row_id,
        file_id,
        phone,
        f"Worker {phone}",
        "31.12.17",
        None,
        supervisor,
        treat,
        "East",
        "Hill",
    )


def visit(
    patient: str,
    visit_date: str,
    sender: str = "10",
    phone: str = "0700000001",
    code: str = "A",
) -> tuple:
    """Build a submission sent at noon on ``visit_date``, given in ISO format."""
    sent_at = datetime.fromisoformat(f"{visit_date} 12:00")
    return sent_at, sender, f"{sent_at:%d.%m.%Y}", patient, phone, code


def compute_message_id(submission: tuple) -> str:
    return md5("".join(submission[2:]).upper().encode()).hexdigest()


def event(name: str, submission: tuple, event_time: datetime | None = None) -> tuple:
    return (
        name,
        event_time or submission[0],
        (compute_message_id(submission), *submission),
        None,
    )


def make_survey_page(page_id: int, *forms: tuple[tuple, str, bool]) -> tuple:
    """Build a survey page row from ``(submission, visit date on the form, answer)`` tuples."""
    items = [
        {
            "response_id": f"{page_id}-{index}",
            "submitted_at": "2018-11-28T09:00:00Z",
            "hidden": {
                "workerphone": sender,
                "patient": name,
                "patientphone": phone,
                "code": code,
                "visitdate": visit_date,
            },
            "answers": [{"field": {"id": "q_care"}, "boolean": answer}],
        }
        for index, ((_, sender, _, name, phone, code), visit_date, answer) in enumerate(
            forms
        )
    ]
    return page_id, None, None, json.dumps({"items": items})


def write_programme(data_dir: Path, **tables: list) -> str:
    """Write a data directory with one upload of each sheet and workers 10 and 20, unless overridden by ``tables``."""
    uploads = [
        (1, "chw_database/a", UPLOAD_TIME),
        (2, "end-dates/a", UPLOAD_TIME),
        (3, "number_changes/a", UPLOAD_TIME),
    ]
    sheet_files = uploads + tables.pop("later_uploads", [])
    defaults = {
        "sheet_files": sheet_files,
        "roster_rows": [worker(1, "10"), worker(2, "20")],
    }
    return write_tables(data_dir, defaults | tables)
