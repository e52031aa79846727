"""Determine which reports are payable and assign them to pay periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from visitledger.functions.periods import period_end, period_number, period_start
from visitledger.functions.times import interval_lit, start_of_day
from visitledger.plans.reports.enrichment import Programme
from visitledger.settings import DEFAULTS, PayScheme, Settings

_WORKER_COLUMNS = ("worker_name", "phone_ps", "treat", "chw_district")

# Report columns required to compute pay.
PAY_INPUT_COLUMNS = (
    "payment_phone",
    "report_time",
    "service_date",
    "training_date",
    "training",
    "invalid",
    *_WORKER_COLUMNS,
)


def is_late(scheme: PayScheme) -> Column:
    return col("report_time") > start_of_day(col("service_date")) + interval_lit(
        scheme.late_after
    )


def build_closed_periods(
    workers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per trained worker and pay period closed as of the run date."""
    training_date = col("training_date")
    period_no = col("period_no")
    num_closed = period_number(training_date, lit(settings.run_day))
    period_numbers = when(num_closed > 0, sequence(lit(0), num_closed - 1))
    return workers.withColumn("period_no", explode(period_numbers)).withColumns(
        {
            "period_start": period_start(training_date, period_no),
            "payment_due": period_end(training_date, period_no),
        }
    )


def assign_pay_status(reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each report's ``status`` and, if it is 'payable' or still 'open', its ``payment_due``.

    The period is derived with date arithmetic, which avoids a join to a calendar table.
    """
    exclusion_reason = (
        when(col("training"), "training")
        .when(col("invalid"), "after_endline")
        .when(is_late(settings.pay), "late")
        .when(expr("service_date IS NULL OR training_date IS NULL"), "undated")
    )
    training_date = col("training_date")
    due_date = when(
        exclusion_reason.isNull(),
        period_end(training_date, period_number(training_date, col("service_date"))),
    )
    period_status = expr(
        f"if(payment_due > DATE '{settings.run_day}', 'open', 'payable')"
    )
    return reports.withColumn("payment_due", due_date).withColumn(
        "status", coalesce(exclusion_reason, period_status)
    )


def count_payable(reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count payable reports per worker and closed period, both uncapped (``reports``) and capped (``counted``)."""
    return (
        assign_pay_status(reports, settings)
        .filter(col("payment_due") <= settings.run_day)
        .groupBy("payment_phone", "payment_due", *_WORKER_COLUMNS)
        .agg(count("*").alias("reports"))
        .selectExpr(
            "payment_phone",
            "payment_due",
            "reports",
            f"least(reports, {settings.pay.cap}) AS counted",
            *_WORKER_COLUMNS,
        )
    )


def pay_period_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each worker's closed monthly pay periods."""
    periods = build_closed_periods(Programme(spark, data_dir).sheets.workers, settings)
    return periods.select("payment_phone", "period_no", "period_start", "payment_due")


def message_pay_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each report's pay status and due date, or its exclusion reason, to help resolve worker disputes."""
    statuses = assign_pay_status(Programme(spark, data_dir).pay_reports(), settings)
    return statuses.select("message_id", "payment_phone", "status", "payment_due")


def capped_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return payable report counts per worker and closed period, the input to every payment scheme."""
    return count_payable(Programme(spark, data_dir).pay_reports(), settings)
