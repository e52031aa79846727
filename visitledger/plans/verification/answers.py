"""Deduplicates survey forms into one answer per visit.

Deduplication uses mergeable partial aggregates (summaries), so the survey page stream can reuse these steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, upper

from visitledger.functions.columns import struct_field_paths, sortable_struct
from visitledger.functions.dates import parse_form_date
from visitledger.plans.verification.responses import flatten_responses
from visitledger.settings import DEFAULTS, Settings
from visitledger.sources.tables import Tables

FORM_KEY = ("page_id", "item_no")

# Forms refer to the same visit if these raw values match, regardless of the worker on the form.
RAW_VISIT_KEY = ("patientphone", "patient", "code", "visitdate")

_RESPONSE_ORDER = ("submitted_at", "response_id", *FORM_KEY)
_FIRST_RESPONSE_FIELDS = ("workerphone", "messageid")


def responses_to_summaries(responses: DataFrame) -> DataFrame:
    """Convert each response with an answer and a complete visit key into a single-response summary."""
    return responses.dropna(subset=["provided_care", *RAW_VISIT_KEY]).selectExpr(
        *RAW_VISIT_KEY,
        *_RESPONSE_ORDER,
        *_FIRST_RESPONSE_FIELDS,
        "provided_care AS any_yes",
        "NOT provided_care AS any_no",
        "1L AS responses",
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the summaries into one per visit."""
    return (
        summaries.groupBy(*RAW_VISIT_KEY)
        .agg(
            F.min(sortable_struct(_RESPONSE_ORDER, _FIRST_RESPONSE_FIELDS)).alias(
                "earliest"
            ),
            bool_or("any_yes").alias("any_yes"),
            bool_or("any_no").alias("any_no"),
            F.sum("responses").alias("responses"),
        )
        .select(
            *RAW_VISIT_KEY,
            *struct_field_paths("earliest", _RESPONSE_ORDER + _FIRST_RESPONSE_FIELDS),
            "any_yes",
            "any_no",
            "responses",
        )
    )


def summaries_to_answers(summaries: DataFrame) -> DataFrame:
    """Normalize merged summaries for matching to reports. A visit is confirmed if any response is yes."""
    return summaries.select(
        *FORM_KEY,
        "submitted_at",
        "workerphone",
        "patientphone",
        upper("patient").alias("patient"),
        upper("code").alias("code"),
        parse_form_date(col("visitdate")).alias("visit_date"),
        "messageid",
        col("any_yes").alias("provided_care"),
        "responses",
        expr("any_yes AND any_no AS conflicting"),
    )


def clean_answers(responses: DataFrame) -> DataFrame:
    return summaries_to_answers(merge_summaries(responses_to_summaries(responses)))


def clean_survey(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one answer per visit, normalized for matching."""
    return clean_answers(
        flatten_responses(
            Tables(spark, data_dir).read("survey_pages"), settings.care_question
        )
    )
