"""Generate small input tables with a high density of edge cases.

All names and numbers are synthetic, and the malformed text is intentional. Values are drawn from small pools
and timestamps from a coarse grid, so ties and exact boundary values occur frequently.
"""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timedelta
from random import Random

WORKER_PHONES = [str(number) for number in range(999_000_000_101, 999_000_000_125)]
UNKNOWN_SENDERS = [
    "999000000901",
    "999000000902",
    "999000000903",
    "999000000101 ",
    "",
    None,
]
NAMES = [
    *(
        "Ana Bel",
        "ana bel",
        "Ana  Bel.",
        "Anna Bel",
        "Anna Bell",
        "Ána Bel",
        "Ena Bal",
        "Straße",
        "STRASSE",
    ),
    *(
        "Bo",
        "B",
        "Bo 👶",
        'Kay, "K"\nLo',
        "Cr\r\nLf\r",
        " Pad\\ ",
        "None",
        "x" * 300,
        "x" * 299 + "y",
        "",
        " ",
        None,
    ),
]
HOUSEHOLD_PHONES = [f"0700{number:06}" for number in range(150)]
COMMON_PHONES = [
    "0711111111",
    "+99 711-111-111",
    "0000000102",
    "0000000000",
    "0",
    "none",
    "",
    None,
]
CODES = ["A", "a", "A", "B", "B", "c", "", " ", None]
DISTRICTS = [
    "North",
    "North",
    "North",
    "north",
    "North ",
    "Dôl/Mer=a%20",
    "Test",
    "007",
    "",
    None,
]
TRAINING_DATES = [
    "29.01.18",
    "30.1.18",
    "31.03.18",
    "31.7.18",
    "30.09.18",
    "1.11.18",
    "31.02.18",
    "1.1.68",
    None,
]
SUPERVISOR_IDS = [
    "02",
    "2.0",
    "999000000103",
    "999000000101",
    "999000000110",
    "3",
    "4",
    "boss",
    "5\n",
    None,
]
ENDLINE_TIMES = [
    "2018-10-01",
    "2018-08-01 00:00:01",
    "2018-11-04T00:10:00",
    "2018-02-30",
    "2018-10-01 24:00:00",
    None,
]
MALFORMED_PAGES = [
    None,
    "",
    "<html></html>",
    '{"items": [{"hidden": {',
    '{"error": 1}',
    '{"items": []} x',
    "[]",
]

_DAYS = [
    datetime(2018, 1, 29),
    datetime(2018, 2, 28),
    datetime(2018, 8, 1),
    datetime(2018, 11, 3),
]
_DAYS += [datetime(2018, 11, 4) - timedelta(weeks=weeks) for weeks in range(-3, 24)]
_TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 10, 20, 30, 700, 1439)
]
_TIME_OFFSETS += [timedelta(microseconds=1), timedelta(minutes=20, microseconds=1)]


def _time(rng: Random) -> datetime | None:
    return (
        None if rng.random() < 0.03 else rng.choice(_DAYS) + rng.choice(_TIME_OFFSETS)
    )


def _make_submission(rng: Random) -> tuple:
    sent_at = _time(rng)
    visit_date = (sent_at or _DAYS[5]) - timedelta(
        days=rng.choice([0, 0, 0, 1, 7, 7, 14, 42, 43, -1])
    )
    valid_dates = [
        f"{visit_date:%d.%m.%Y}",
        f"{visit_date.day}.{visit_date.month}.{visit_date.year}",
        f"on {visit_date:%d / %m--%Y}",
    ]
    invalid_dates = [
        f"{visit_date:%d.%m.%y}",
        f"{visit_date:%d.%m.%Y}\n",
        "31.02.2018",
        "1.1.0000",
        "1.1.0001",
        "٣.1.2018",
        " ",
        None,
    ]
    sender = rng.choice(WORKER_PHONES + WORKER_PHONES[:1] * 10 + UNKNOWN_SENDERS)
    household_phones = (
        HOUSEHOLD_PHONES[WORKER_PHONES.index(sender) * 6 :][:7]
        if sender in WORKER_PHONES
        else HOUSEHOLD_PHONES[:30]
    )
    return (
        sent_at,
        sender,
        rng.choice(valid_dates if rng.random() < 0.85 else invalid_dates),
        rng.choice(NAMES[:4] * 3 + NAMES),
        rng.choice(
            household_phones[: rng.randint(1, 7)]
            if rng.random() < 0.93
            else COMMON_PHONES
        ),
        rng.choice(CODES[:4] * 3 + CODES),
    )


def _make_message_row(submission: tuple) -> tuple:
    sent_at, sender, date, name, phone, code = submission
    visit_fields = (date, name and name.upper(), phone, code and code.upper())
    return (
        hashlib.md5("".join(map(str, visit_fields)).encode()).hexdigest(),
        sent_at,
        sender,
        *visit_fields,
    )


def _make_event(rng: Random, submission: tuple) -> tuple:
    record = _make_message_row(submission)
    delay = rng.choice(
        [timedelta(days=days) for days in (-1, 0, 1, 2, 28)]
    ) + rng.choice(_TIME_OFFSETS)
    return (
        rng.choice(["called"] * 4 + ["attempted"] * 6 + ["noConsent", "Called", None]),
        rng.choice(
            [submission[0] and submission[0] + delay] * 8 + [datetime(1970, 1, 1), None]
        ),
        rng.choice(
            [record] * 20 + [None, (None, *record[1:]), ("unknown", *record[1:])]
        ),
        rng.choice([None, (None,), ("b",), ("C",), ("ß",)]),
    )


def _make_form(rng: Random, submission: tuple) -> dict | None:
    message_id, sent_at, sender, _, name, phone, code = _make_message_row(submission)
    visit_date = (sent_at or _DAYS[5]) - timedelta(days=rng.choice([0, 0, 0, 1, 7]))
    dates = [
        f"{visit_date:%Y-%m-%d}",
        f"{visit_date:%Y-%m-%d}T23:00:00-05:00",
        f"{visit_date.month}/{visit_date.day}/{visit_date.year}",
    ]
    hidden_fields = {
        "workerphone": rng.choice([sender] * 8 + [WORKER_PHONES[1], None]),
        "patientphone": rng.choice([phone] * 9 + [f"+99{phone}"]),
        "patient": rng.choice([name] * 6 + [submission[3], f"{name}é", str(name)[2:]]),
        "code": code,
        "visitdate": rng.choice(
            dates * 3 + [f"{visit_date:%b %d %Y}".upper(), "Feb 30 2018", "soon", None]
        ),
        "messageid": rng.choice([message_id, message_id, "unknown", None, None]),
    }
    answers = [
        *(
            {"field": {"id": "q_care"}, "boolean": value}
            for value in (True, True, True, False, False, None)
        ),
        {"field": {"id": "q_rating"}, "number": rng.choice([1, 2.5])},
        {"field": {"id": "q_note"}, "text": ""},
        {"field": None, "boolean": True},
    ]
    form = {
        "response_id": rng.choice([f"r{rng.randrange(300)}"] * 9 + [None]),
        "submitted_at": rng.choice(
            [f"{visit_date + timedelta(days=9):%Y-%m-%dT%H:%M:%SZ}"] * 9
            + [f"{visit_date}", None]
        ),
        rng.choice(["hidden"] * 30 + ["Hidden"]): hidden_fields,
        "answers": rng.choice([rng.sample(answers, 3)] * 15 + [[], None]),
    }
    return None if rng.random() < 0.02 else form


def _make_survey_pages(rng: Random, submissions: list[tuple]) -> list[tuple]:
    surveyed_submissions = rng.sample(submissions, len(submissions) // 4)
    bodies = [
        json.dumps(
            {
                "items": [
                    _make_form(rng, rng.choice(surveyed_submissions))
                    for _ in range(rng.randrange(25))
                ]
            }
        )
        for _ in range(len(submissions) // 25)
    ]
    bodies += bodies[:3] + MALFORMED_PAGES
    window_starts = [
        datetime(2018, 5, 1) + timedelta(weeks=rng.randint(-1, 32)) for _ in bodies
    ]
    return [
        (page, start, start + timedelta(weeks=1), body)
        for page, (start, body) in enumerate(zip(window_starts, bodies))
    ]


def _make_legacy_document(rng: Random, index: int, submission: tuple) -> tuple:
    attempts = [
        rng.choice([submission[0], _time(rng)]) for _ in range(rng.randrange(4))
    ]
    return (
        f"{rng.randrange(100):02}{index:022x}",
        rng.choice([submission] * 8 + [_make_submission(rng), None]),
        rng.choice(CODES),
        rng.choice([submission[2], None, None]),
        rng.choice([submission[0], _time(rng), None]),
        rng.choice([True, False, None]),
        rng.choice([True, False, None, None]),
        rng.choice([attempts, None]),
    )


def _make_sheet_tables(rng: Random) -> dict[str, list]:
    uploads = [
        *(
            ("chw_database/b", 3),
            ("chw_database/a", 3),
            ("chw_database/empty", 2),
            ("chw_database/z", 1),
        ),
        *(
            ("end-dates/only", 1),
            ("number_changes/old", 1),
            ("number_changes/new", 2),
            ("Chw_database/other", 9),
        ),
    ]
    assignments_by_phone = {
        phone: (
            rng.choice(TRAINING_DATES[:4] * 4 + TRAINING_DATES),
            "0123",
            rng.choice(SUPERVISOR_IDS),
            rng.choice([0, 1, 2, 3] * 4 + [7, None]),
            rng.choice(DISTRICTS),
            "Area",
        )
        for phone in [*WORKER_PHONES, None]
    }
    roster = [
        (
            file_id,
            phone,
            rng.choice(NAMES),
            *assignments_by_phone[phone if rng.random() < 0.85 else None],
        )
        for file_id in (1, 2, 4, 8)
        for phone in rng.sample(WORKER_PHONES, 22)
        + rng.sample(list(assignments_by_phone), 4)
    ]
    endline = [
        (5, rng.choice([*WORKER_PHONES, *UNKNOWN_SENDERS]), rng.choice(ENDLINE_TIMES))
        for _ in range(16)
    ]
    phone_numbers = [int(phone) for phone in WORKER_PHONES[2:14]] + [
        999_000_000_901,
        5,
        None,
    ]
    crosswalk = [
        (file_id, *rng.choices(phone_numbers, k=2))
        for file_id in (6, 7)
        for _ in range(16)
    ]
    return {
        "sheet_files": [
            (file_id, key, datetime(2018, 11, day))
            for file_id, (key, day) in enumerate(uploads, 1)
        ],
        "roster_rows": [(row_id, *row) for row_id, row in enumerate(roster)],
        "endline_rows": [(row_id, *row) for row_id, row in enumerate(endline)],
        "crosswalk_rows": [(row_id, *row) for row_id, row in enumerate(crosswalk)],
    }


def generate_edge_case_tables(
    seed: int, num_submissions: int = 1200
) -> dict[str, list]:
    """Generate rows for every input table, based on ``num_submissions`` original submissions."""
    rng = Random(seed)
    originals = [_make_submission(rng) for _ in range(num_submissions)]
    resends = [
        (
            rng.choice([sent_at, _time(rng)]),
            rng.choice([sender, *WORKER_PHONES[:3], None]),
            *visit_fields,
        )
        for sent_at, sender, *visit_fields in rng.choices(
            originals, k=num_submissions // 4
        )
    ]
    resends += [
        (
            sent_at,
            rng.choice([sender, sender, WORKER_PHONES[1]]),
            date,
            f"{name}.",
            phone,
            code,
        )
        for sent_at, sender, date, name, phone, code in rng.choices(
            originals, k=num_submissions // 10
        )
    ]
    submissions = (
        rng.sample(originals + resends, len(originals + resends)) + originals[:20]
    )
    events = [
        _make_event(rng, rng.choice(originals[: num_submissions // 3]))
        for _ in range(num_submissions // 2)
    ]
    payloads = [
        json.dumps({"_id": _make_message_row(row)[0]}) for row in originals[:40]
    ] + ['{"_id": "unknown"}', '{"_id": "']
    entry_ids = rng.sample(range(-50, 10**12), 120)
    return {
        "raw_messages": submissions,
        "call_events": events + events[:20],
        "survey_pages": _make_survey_pages(rng, submissions),
        "legacy_messages": [
            _make_legacy_document(rng, index, rng.choice(originals[:80]))
            for index in range(150)
        ],
        "queue_entries": [
            (entry_id, rng.choice([*DISTRICTS[:-1], "Gone"]), rng.choice(payloads))
            for entry_id in entry_ids
        ],
        **_make_sheet_tables(rng),
    }
