"""Uses survey verdicts to flag suspect workers and reconcile the call centre's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from visitledger.functions.statistics import wilson_upper_bound
from visitledger.operators.staging import stage_with_metrics
from visitledger.plans.reports.enrichment import Programme
from visitledger.plans.verification.answers import clean_survey
from visitledger.plans.verification.linkage import reports_with_verdicts
from visitledger.settings import DEFAULTS, Settings


def compute_confirmation_rates(report_verdicts: DataFrame) -> DataFrame:
    """Compute each checked worker's rate, setting ``suspect`` if its Wilson upper bound is below the overall rate."""
    worker_counts, metrics = stage_with_metrics(
        report_verdicts.filter("NOT training AND confirmed IS NOT NULL")
        .groupBy("payment_phone")
        .agg(count("*").alias("checked"), count_if("confirmed").alias("confirmed")),
        rate=expr("try_divide(sum(confirmed), sum(checked))"),
    )
    worker_rates = worker_counts.withColumns(
        {
            "confirm_rate": expr("confirmed / checked"),
            "upper_bound": wilson_upper_bound(col("confirmed"), col("checked")),
        }
    )
    return worker_rates.withColumn("suspect", col("upper_bound") < metrics["rate"])


def find_call_log_mismatches(report_verdicts: DataFrame) -> DataFrame:
    """Return the reports for which the call log and the survey forms disagree."""
    mismatch = """CASE WHEN confirmed IS NOT NULL AND no_consent THEN 'surveyed_despite_refusal'
                       WHEN confirmed IS NOT NULL AND NOT called THEN 'survey_without_call'
                       WHEN confirmed IS NULL AND called THEN 'call_without_survey' END AS mismatch"""
    return report_verdicts.selectExpr(
        "message_id", "chw_district", mismatch, "confirmed"
    ).filter("mismatch IS NOT NULL")


def worker_verification_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag workers whose reports are denied by patients more often than expected by chance."""
    reports = Programme(spark, data_dir).reports(patients=True)
    answers = clean_survey(spark, data_dir, settings)
    return compute_confirmation_rates(
        reports_with_verdicts(reports, answers, "payment_phone", "training")
    )


def call_survey_mismatches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find calls without a completed form, and forms submitted without a logged call or despite a refusal."""
    reports = Programme(spark, data_dir).reports(patients=True, calls=True)
    answers = clean_survey(spark, data_dir, settings)
    return find_call_log_mismatches(
        reports_with_verdicts(reports, answers, "chw_district", "called", "no_consent")
    )
