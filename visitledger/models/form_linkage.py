"""Probabilistic record linkage of survey forms to reports, trained on the forms that quote a report id.

For each blocking key, a form's candidates are the matching reports from the same day and from the nearest day
on either side. The keys range from all fields down to two, and tolerate a worker's alternate number, a different
phone format and a typo in the name. A classifier then scores each candidate pair on its comparison features.
"""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    left,
    lit,
    monotonically_increasing_id,
    right,
    struct,
)

from visitledger.functions.identity import name_key, phone_key
from visitledger.functions.times import timestamp_lit
from visitledger.models.classifier import fit_probability
from visitledger.operators.nearest import join_neighbours_by_day
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme
from visitledger.plans.verification.answers import FORM_KEY, clean_survey
from visitledger.plans.verification.linkage import (
    ENCOUNTER_KEY,
    VISIT_KEY,
    rename_to_report_columns,
    with_quoted_ids,
)
from visitledger.settings import DEFAULTS, Settings

# A single typo leaves either the prefix or the suffix of a name unchanged.
_BLOCKING_KEYS = (
    ENCOUNTER_KEY,
    *combinations(ENCOUNTER_KEY, len(ENCOUNTER_KEY) - 1),
    ("phone_key", "code"),
    ("phone_key", "name_start"),
    ("phone_key", "name_end"),
    ("sender_phone", "code", "name_start"),
    ("sender_phone", "code", "name_end"),
)

_FEATURES = (
    *(f"{field} <=> report.{field}" for field in VISIT_KEY),
    "sender_phone IN (report.sender_phone, report.payment_phone)",
    "same_phone_key",
    "levenshtein(patient_name, report.patient_name, 2) >= 0",
    "service_date IS NULL",
    "ln(1 + abs(datediff(service_date, report.service_date)))",
    "submitted_at < report.report_time",
    "ln(1 + abs(datediff(submitted_at, report.report_time)))",
)

_MIN_CONFIDENCE = 0.1


def _add_blocking_keys(
    df: DataFrame, worker_phones_sql: str, date_sql: str, *columns: str
) -> DataFrame:
    """Explode to one row per worker phone number and blocking key, with the key's hash as ``block``."""
    normalized_name = name_key(col("patient_name"))
    keyed_df = df.withColumns(
        {
            "phone_key": coalesce(phone_key(col("patient_phone")), "patient_phone"),
            "name_start": left(normalized_name, lit(4)),
            "name_end": right(normalized_name, lit(4)),
        }
    ).withColumn(
        "sender_phone", expr(f"explode(array_distinct(array({worker_phones_sql})))")
    )
    block_hashes = ", ".join(
        f"xxhash64({index}, {', '.join(fields)})"
        for index, fields in enumerate(_BLOCKING_KEYS)
    )
    return keyed_df.selectExpr(
        *columns,
        f"{date_sql} AS service_date",
        f"explode(array({block_hashes})) AS block",
    )


def _add_surrogate_key(reports: DataFrame) -> DataFrame:
    """Stage the reports with a surrogate key, ``report_no``, that is much cheaper to shuffle than their id."""
    if "report_no" in reports.columns:
        return reports
    linkage_df = reports.select(
        "message_id", *VISIT_KEY, "payment_phone", "report_time"
    )
    return stage(linkage_df.withColumn("report_no", monotonically_increasing_id()))


def find_candidate_reports(reports: DataFrame, forms: DataFrame) -> DataFrame:
    """Join forms to their candidates, held in a ``report`` struct. Pairs matching several blocking keys may repeat."""
    reports = _add_surrogate_key(reports).dropna(subset="message_id")
    report_struct = struct(*VISIT_KEY, "payment_phone", "report_time").alias("report")
    candidates = join_neighbours_by_day(
        stage(
            _add_blocking_keys(
                forms,
                "sender_phone",
                "coalesce(service_date, date(submitted_at))",
                *FORM_KEY,
            )
        ),
        _add_blocking_keys(
            reports, "sender_phone, payment_phone", "service_date", "report_no"
        ),
        on=["block"],
        day="service_date",
        pick="report_no",
        askers=forms,
        details=reports.select("report_no", "message_id", report_struct),
    )
    same_phone_key = phone_key(col("patient_phone")) == phone_key(
        col("report.patient_phone")
    )
    return candidates.drop("report_no").withColumn("same_phone_key", same_phone_key)


def link_forms(
    reports: DataFrame, answers: DataFrame, hold_out_from: datetime
) -> DataFrame:
    """Link each answer to its most likely report. Forms submitted from ``hold_out_from`` on are held out for testing."""
    reports = _add_surrogate_key(reports)
    is_held_out = isnotnull("quoted_id") & (
        col("submitted_at") >= timestamp_lit(hold_out_from)
    ).eqNullSafe(True)
    forms = stage(
        rename_to_report_columns(with_quoted_ids(reports, answers)).withColumn(
            "held_out", is_held_out
        )
    )
    features = {f"feature{index}": feature for index, feature in enumerate(_FEATURES)}
    comparisons = find_candidate_reports(reports, forms).selectExpr(
        *FORM_KEY,
        "message_id",
        "if(held_out, NULL, message_id = quoted_id) AS is_match",
        " + ".join(f"int(NOT {field} <=> report.{field})" for field in VISIT_KEY)
        + " AS differences",
        *(f"{feature} AS {name}" for name, feature in features.items()),
    )
    # Deduplicate a form's candidates with identical features, so a high-volume day does not dominate the fit.
    # They also get the same score, so only the one with the smallest id could be selected.
    grouped = comparisons.groupBy(*FORM_KEY, "is_match", "differences", *features)
    pairs = stage(grouped.agg(F.min("message_id").alias("message_id")))
    train_df = pairs.dropna(subset="is_match")
    best_matches = (
        pairs.withColumn(
            "confidence", fit_probability(train_df, "is_match", list(features))
        )
        .filter(col("confidence") >= _MIN_CONFIDENCE)
        .groupBy(*FORM_KEY)
        .agg(
            expr(
                "min_by(message_id, struct(-confidence, differences, message_id)) AS linked_id"
            ),
            F.max("confidence").alias("confidence"),
        )
    )
    return forms.selectExpr(*FORM_KEY, "quoted_id AS true_id", "held_out").join(
        best_matches, list(FORM_KEY), "left"
    )


def learned_survey_linkage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    hold_out_from: datetime = datetime(2018, 10, 1),
) -> DataFrame:
    """Link answers to reports without matching on the report id, and include the true id where the form has one."""
    reports = Programme(spark, data_dir).reports(patients=True)
    return link_forms(reports, clean_survey(spark, data_dir, settings), hold_out_from)
