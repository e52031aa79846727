"""The payroll job and the ledger that tracks payments across runs."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lit

from visitledger.folders import resolve_output_path
from visitledger.functions.times import timestamp_lit
from visitledger.plans.pay.schemes import PAYMENT_COLUMNS, PAYMENT_KEY, payments
from visitledger.plans.reports.enrichment import Programme
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.exports import Exports
from visitledger.sinks.keyed_table import DELETED, KeyedTable
from visitledger.sinks.tables import publish_table
from visitledger.sources.tables import create_empty_df

# Mapping of export name to role, and the schema shared by both exports.
PAYMENT_EXPORTS = {"workers": "worker", "supers": "supervisor"}
EXPORT_SCHEMA = "number string, payment bigint, reports bigint, payment_due date"


def export_payments(
    programme: Programme, exports: Exports, settings: Settings
) -> DataFrame:
    """Publish both payment exports sorted by due date, then read them back and return them.

    The run's payments are persisted first and both exports are derived from that table. A restart therefore
    uses the same snapshot, even if more reports have arrived in the meantime.
    """
    run_time = settings.run_time
    run_payments = publish_table(
        payments(programme.pay_reports(), settings),
        "payments",
        run_time,
        exports.folder.path,
    )
    for name, role in PAYMENT_EXPORTS.items():
        role_payments = run_payments.filter(col("role") == role).drop("role")
        exports.publish(role_payments.orderBy("payment_due", "number"), name, run_time)
    export_dfs = (
        exports.read(name, run_time, EXPORT_SCHEMA).withColumn("role", lit(role))
        for name, role in PAYMENT_EXPORTS.items()
    )
    return reduce(DataFrame.unionByName, export_dfs).select(*PAYMENT_COLUMNS)


def backfill_payments(
    data_dir: str, exports: Exports, settings: Settings, run_times: Iterable[datetime]
) -> None:
    """Backfill missing or incomplete payroll runs in order, each using the reports as of its run time."""
    for run_time in sorted(run_times):
        if not all(exports.has(name, run_time) for name in PAYMENT_EXPORTS):
            programme = Programme(exports.folder.spark, data_dir, until=run_time)
            export_payments(
                programme, exports, dataclasses.replace(settings, run_time=run_time)
            )


def summarize_payment_exports(exports: Exports) -> DataFrame:
    """Read each complete payment export and return its row count, total and whether it is from the latest run."""
    available_exports = [
        (name, run_time)
        for name in PAYMENT_EXPORTS
        for run_time in exports.run_times(name)
    ]
    summaries = (
        exports.read(name, run_time, EXPORT_SCHEMA).select(
            lit(name),
            timestamp_lit(run_time),
            count("*"),
            expr("coalesce(sum(payment), 0)"),
            lit(all(other <= run_time for _, other in available_exports)),
        )
        for name, run_time in available_exports
    )
    schema = "export_name string, run_time timestamp_ntz, row_count bigint, total_payment bigint, latest boolean"
    return reduce(
        DataFrame.union, summaries, create_empty_df(exports.folder.spark, schema)
    )


class PaymentLedger:
    """Stores the latest run's payments along with their previous amounts."""

    _SCHEMA = (
        "role string, number string, payment_due date, payment bigint, reports bigint, "
        "replaced bigint, changed_in bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self._SCHEMA, PAYMENT_KEY)

    def is_new(self) -> bool:
        return self._table.latest_version() is None

    def merge(self, run_payments: DataFrame, settings: Settings) -> bool:
        """Insert, update and delete payments to match a run. This is a no-op if the run is already merged."""
        run_number = settings.run_number
        if self._table.has(run_number):
            return False
        existing = self._table.read(before=run_number).selectExpr(
            *PAYMENT_KEY, "payment AS replaced", "reports AS had"
        )
        changes = (
            run_payments.join(existing, list(PAYMENT_KEY), "full")
            .filter("NOT (payment <=> replaced AND reports <=> had)")
            .withColumns({"changed_in": lit(run_number), DELETED: isnull("payment")})
        )
        return self._table.upsert(changes, run_number)

    def read(self) -> DataFrame:
        """Return every payment with its adjustment and merge action from the latest run."""
        changed_in_latest = f"changed_in = {self._table.latest_version() or 0}"
        return self._table.read().selectExpr(
            *PAYMENT_KEY,
            "payment",
            "reports",
            f"if({changed_in_latest}, coalesce(replaced, 0), payment) AS paid_before",
            "payment - paid_before AS adjustment",
            f"if({changed_in_latest}, if(replaced IS NULL, 'inserted', 'updated'), 'unchanged') AS action",
        )


def payroll(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export worker and supervisor payments for every closed period, and return both exports."""
    exports = Exports(spark, resolve_output_path(spark, output_dir))
    return export_payments(Programme(spark, data_dir), exports, settings)


def payroll_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    initial_load_time: datetime = datetime(2018, 11, 1),
) -> DataFrame:
    """Merge this run into the ledger and return it, showing new payments and adjustments for late-arriving reports.

    A new ledger is first initialized with the payroll as of ``initial_load_time``.
    """
    ledger = PaymentLedger(spark, f"{resolve_output_path(spark, output_dir)}/ledger")
    reports = Programme(spark, data_dir).pay_reports()
    # Deduplication keeps each report's earliest submission, so filtering after it is equivalent to filtering before.
    initial_reports = reports.filter(
        col("report_time") < timestamp_lit(initial_load_time)
    )
    initial_settings = dataclasses.replace(settings, run_time=initial_load_time)
    if ledger.is_new():
        ledger.merge(payments(initial_reports, initial_settings), initial_settings)
    ledger.merge(payments(reports, settings), settings)
    return ledger.read()
