"""Restart drills: inject a failure into a real job at its most critical point, then resume it."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from visitledger.folders import resolve_output_path, short_lived_scratch
from visitledger.jobs.nightly import run_night
from visitledger.jobs.payments import backfill_payments, summarize_payment_exports
from visitledger.plans.reports.enrichment import Programme
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.exports import Exports, entry_name

_MISSED_RUN_TIMES = (
    datetime(2018, 11, 29, 2),
    datetime(2018, 11, 30, 2),
    datetime(2018, 12, 1, 2),
)


class InjectedFailure(RuntimeError):
    """Raised by a drill to simulate a job failure."""


def nightly_restart_drill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    fail_after: str = "workers",
) -> DataFrame:
    """Run the nightly jobs with a failure injected between the two payment exports, and summarize the outputs."""

    def inject_failure(export: str) -> None:
        if export == fail_after:
            raise InjectedFailure(f"planned stop after the export '{export}'")

    output_path = resolve_output_path(spark, output_dir)
    with short_lived_scratch(spark):
        return run_night(
            Programme(spark, data_dir, output_path),
            Exports(spark, output_path, on_publish=inject_failure),
            settings,
        )


class _FailingExports(Exports):
    """Simulates losing the machine by failing partway through the first export of a given run."""

    def __init__(self, spark: SparkSession, path: str, failing_run_time: datetime):
        super().__init__(spark, path)
        self._breaks_at = failing_run_time

    def publish(self, df: DataFrame, name: str, run_time: datetime) -> None:
        entry = entry_name(name, run_time)
        if run_time == self._breaks_at and not self.folder.has(entry):
            df.filter(F.hash("*") > 0).write.csv(self.folder.child(entry), header=True)
            raise InjectedFailure(f"planned stop within the export '{entry}'")
        super().publish(df, name, run_time)


def export_catch_up(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = _MISSED_RUN_TIMES,
) -> DataFrame:
    """Backfill missed payrolls, failing the last mid-export, and summarize the visible exports before and after recovery."""
    output_path = resolve_output_path(spark, output_dir)
    exports = Exports(spark, output_path)
    with suppress(InjectedFailure):
        backfill_payments(
            data_dir,
            _FailingExports(spark, output_path, max(run_times)),
            settings,
            run_times,
        )
    after_failure = summarize_payment_exports(exports).select(
        lit("stopped").alias("phase"), "*"
    )
    backfill_payments(data_dir, exports, settings, run_times)
    return after_failure.unionByName(
        summarize_payment_exports(exports).withColumn("phase", lit("final"))
    )
