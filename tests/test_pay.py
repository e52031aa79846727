from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import connect_duckdb, create_df, collect_sorted_tuples
from visitledger.jobs.payments import PaymentLedger, payroll_ledger_merge
from visitledger.plans.pay.accounts import (
    payroll_chain_corrections,
    payroll_snapshot_impact,
)
from visitledger.plans.pay.counts import (
    assign_pay_status,
    build_closed_periods,
    count_payable,
)
from visitledger.plans.pay.schemes import apply_bonus, apply_payout, arm_bonus, payments
from visitledger.settings import PayScheme, Settings
from visitledger.sql_definitions import definition_sql

JUNE_SETTINGS = Settings(run_time=datetime(2018, 6, 1))
VISIT, DUE = date(2018, 4, 1), date(2018, 4, 2)
REPORT_SCHEMA = (
    "payment_phone string, phone_ps string, treat int, service_date date, report_time timestamp_ntz, "
    "training_date date, training boolean, invalid boolean, worker_name string, chw_district string"
)


def report(
    phone: str = "w", supervisor: str | None = "s", arm: int | None = 0, **overrides
) -> dict:
    defaults = {
        "service_date": VISIT,
        "training_date": date(2018, 1, 1),
        "training": False,
        "invalid": False,
    }
    return {
        "payment_phone": phone,
        "phone_ps": supervisor,
        "treat": arm,
        **defaults,
        **overrides,
    }


def compute_payment_amounts(
    spark, reports: list[dict], settings: Settings = JUNE_SETTINGS
) -> dict[str, int]:
    return dict(
        collect_sorted_tuples(
            payments(create_df(spark, reports, REPORT_SCHEMA), settings).select(
                "number", "payment"
            )
        )
    )


def compute_reference_payroll(
    data_dir: str, **table_overrides: str
) -> dict[tuple, tuple]:
    """Return (payment, reports) by (role, number, due date), overriding input tables with the given SQL queries."""
    connection = connect_duckdb(data_dir)
    for name, query in table_overrides.items():
        connection.execute(f"CREATE TABLE new_{name} AS {query}")
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM new_{name}")
    rows = connection.sql(definition_sql("payroll")).fetchall()
    return {
        (role, number, due_date): (payment, reports)
        for role, number, payment, reports, due_date in rows
    }


def differences(before: dict, after: dict) -> list[tuple]:
    pairs = (
        (key, before.get(key, [0])[0], after.get(key, [0])[0]) for key in before | after
    )
    return sorted((*key, old, new, new - old) for key, old, new in pairs if old != new)


def test_bonuses_depend_on_treatment_arm(spark):
    amounts = compute_payment_amounts(
        spark, [report(f"w{arm}", f"s{arm}", arm) for arm in (0, 1, 2, 3, None)]
    )
    assert [amounts[f"w{arm}"] for arm in (0, 1, 2, 3, None)] == [
        10_000,
        10_000,
        12_000,
        11_000,
        10_000,
    ]
    assert [amounts[f"s{arm}"] for arm in (0, 1, 2, 3, None)] == [
        10_000,
        12_000,
        10_000,
        11_000,
        10_000,
    ]


def test_cap_applies_per_worker_not_per_team(spark):
    reports = [report("busy", arm=3)] * 49 + [
        report("calm", arm=3),
        report("alone", None, 3),
    ]
    assert compute_payment_amounts(spark, reports) == {
        "busy": 40_000,
        "calm": 11_000,
        "alone": 11_000,
        "s": 41_000,
    }
    high_cap_settings = Settings(
        JUNE_SETTINGS.run_time, pay=PayScheme(base=0, cap=40, supervisor_rates={})
    )
    assert compute_payment_amounts(spark, reports, high_cap_settings) == {
        "busy": 40_000,
        "calm": 1_000,
        "alone": 1_000,
        "s": 0,
    }


def test_mixed_team_uses_first_non_null_arm_by_phone_number(spark):
    assert (
        compute_payment_amounts(
            spark, [report("3", arm=0), report("1", arm=None), report("2", arm=1)]
        )["s"]
        == 16_000
    )


def test_assign_pay_status(spark):
    deadline = datetime(2018, 4, 1) + timedelta(days=42)
    cases = {
        "practice": (report(training=True, invalid=True), "training", None),
        "left": (report(invalid=True), "after_endline", None),
        "just in time": (report(report_time=deadline), "payable", DUE),
        "just late": (
            report(report_time=deadline + timedelta(microseconds=1)),
            "late",
            None,
        ),
        "untrained": (report(training_date=None), "undated", None),
        "first day of a period": (
            report(service_date=date(2018, 5, 2)),
            "open",
            date(2018, 6, 2),
        ),
        "due on the run day": (
            report(training_date=date(2018, 1, 31), service_date=date(2018, 5, 31)),
            "payable",
            date(2018, 6, 1),
        ),
        "short month": (
            report(training_date=date(2018, 1, 29), service_date=date(2018, 2, 28)),
            "payable",
            date(2018, 3, 30),
        ),
    }
    reports_df = create_df(
        spark,
        [{**case[0], "worker_name": name} for name, case in cases.items()],
        REPORT_SCHEMA,
    )
    statuses_df = assign_pay_status(reports_df, JUNE_SETTINGS).select(
        "worker_name", "status", "payment_due"
    )
    assert collect_sorted_tuples(statuses_df) == sorted(
        (name, *case[1:]) for name, case in cases.items()
    )


def test_only_completed_periods_are_listed(spark):
    expected = {
        date(2018, 3, 5): 2,
        date(2017, 1, 10): 15,
        date(2018, 1, 9): 4,
        date(2017, 12, 10): 4,
    }
    excluded_dates = [date(2018, 5, 10), date(2018, 4, 10), date(2030, 1, 1), None]
    workers_df = create_df(
        spark, [(day,) for day in [*expected, *excluded_dates]], "training_date date"
    )
    periods_df = build_closed_periods(workers_df, Settings(datetime(2018, 5, 10)))
    assert (
        dict(collect_sorted_tuples(periods_df.groupBy("training_date").count()))
        == expected
    )


def test_supports_custom_bonus_and_payout_rules(spark):
    reports = [
        report("a", arm=2),
        report("b", arm=3),
        report("b", arm=3, service_date=date(2018, 2, 1)),
    ]
    counts_df = count_payable(create_df(spark, reports, REPORT_SCHEMA), JUNE_SETTINGS)
    standard_pay_df = apply_bonus(
        counts_df, arm_bonus(JUNE_SETTINGS.pay.worker_rates), JUNE_SETTINGS.pay
    )
    assert collect_sorted_tuples(
        standard_pay_df.select("payment_phone", "payment")
    ) == [("a", 12_000), ("b", 11_000), ("b", 11_000)]

    payout_df = apply_payout(
        counts_df,
        lambda df: df.select("payment_phone", "payment_due", lit(5).alias("fee")),
    )
    assert list(map(tuple, payout_df.collect())) == [
        ("b", date(2018, 2, 2), 5, 1),
        ("a", DUE, 5, 2),
        ("b", DUE, 5, 3),
    ]


def test_ledger_merge_applies_each_run_idempotently(spark, tmp_path):
    def create_payroll_df(**amounts: int):
        rows = [
            ("worker", number, payment, 1, DUE) for number, payment in amounts.items()
        ]
        return create_df(
            spark,
            rows,
            "role string, number string, payment bigint, reports bigint, payment_due date",
        )

    ledger = PaymentLedger(spark, str(tmp_path))
    ledger.merge(
        create_payroll_df(same=1, cut=5, gone=9), Settings(datetime(2018, 5, 1))
    )
    assert ledger.merge(create_payroll_df(same=1, cut=3, new=7), JUNE_SETTINGS)
    assert not PaymentLedger(spark, str(tmp_path)).merge(
        create_payroll_df(same=1, cut=3, new=7), JUNE_SETTINGS
    )
    assert collect_sorted_tuples(
        ledger.read().select("number", "payment", "adjustment", "action")
    ) == [
        ("cut", 3, -2, "updated"),
        ("new", 7, 7, "inserted"),
        ("same", 1, 0, "unchanged"),
    ]


def test_ledger_merge_compares_with_previous_month_payroll(spark, awkward_dir):
    previous_payroll = compute_reference_payroll(
        awkward_dir,
        raw_messages="SELECT * FROM raw_messages WHERE report_date < '2018-11-01'",
    )
    before = {
        key: value
        for key, value in previous_payroll.items()
        if key[2] <= date(2018, 11, 1)
    }

    def build_ledger_row(key: tuple, current: tuple) -> tuple:
        action = (
            "inserted"
            if key not in before
            else "unchanged" if before[key] == current else "updated"
        )
        previous_payment = before.get(key, [0])[0]
        return (*key, *current, previous_payment, current[0] - previous_payment, action)

    expected = sorted(
        build_ledger_row(*payment)
        for payment in compute_reference_payroll(awkward_dir).items()
    )
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert collect_sorted_tuples(payroll_ledger_merge(spark, awkward_dir)) == expected


@pytest.mark.parametrize("change", ["sheets", "chains"])
def test_what_if_comparisons(spark, awkward_dir, change):
    current = compute_reference_payroll(awkward_dir)
    latest_snapshots_sql = f"({definition_sql('latest_snapshots')})"
    if change == "sheets":
        older_snapshots_sql = f"SELECT * FROM sheet_files WHERE file_id NOT IN (SELECT file_id FROM {latest_snapshots_sql} WHERE versions > 1)"
        expected = differences(
            compute_reference_payroll(awkward_dir, sheet_files=older_snapshots_sql),
            current,
        )
        actual_df = payroll_snapshot_impact(spark, awkward_dir)
    else:
        resolved_chains_sql = f"""SELECT 0 AS row_id, file_id, old_number, final_number AS last_number
                       FROM ({definition_sql("resolve_number_chains")}), {latest_snapshots_sql} WHERE prefix = 'number_changes/'"""
        expected = differences(
            current,
            compute_reference_payroll(awkward_dir, crosswalk_rows=resolved_chains_sql),
        )
        actual_df = payroll_chain_corrections(spark, awkward_dir)
    assert expected and collect_sorted_tuples(actual_df) == expected
