"""Quarantine invalid submissions for review. Other jobs still include them in their counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, isnull

from visitledger.functions.columns import with_pushdown_barrier, condition_labels
from visitledger.functions.dates import typed_date
from visitledger.plans.intake.messages import normalize
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.tables import quarantine
from visitledger.sources.tables import Tables


def _is_blank(column_name: str) -> Column:
    return expr(f"{column_name} IS NULL OR trim({column_name}) = ''")


def find_invalid_messages(submissions: DataFrame) -> DataFrame:
    """Return submissions with a missing field or unparseable date, listing the failed checks in ``problems``."""
    failed_checks = condition_labels(
        no_time=isnull("report_time"),
        no_sender=_is_blank("sender_phone"),
        no_date=_is_blank("og_service_date"),
        no_name=_is_blank("patient_name"),
        no_code=_is_blank("code"),
        bad_date=~_is_blank("og_service_date")
        & typed_date(col("og_service_date")).isNull(),
    )
    return submissions.select(
        "*", with_pushdown_barrier(problems=array_join(failed_checks, ","))
    ).filter("problems <> ''")


def validate_messages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the submission schema, write invalid records to a quarantine table and return that table."""
    raw_messages = Tables(spark, data_dir).read_checked("raw_messages")
    rejected_df = find_invalid_messages(normalize(raw_messages))
    return quarantine(
        raw_messages, rejected_df, "messages", settings.run_time, output_dir
    ).rows
