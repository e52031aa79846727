"""Predict which reports are likely to be false, using patients' survey answers as labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from visitledger.functions.times import is_night, timestamp_lit
from visitledger.models.classifier import fit_probability
from visitledger.models.habits import (
    CODE_TRAITS,
    summarize_phone_usage,
    compute_worker_traits,
)
from visitledger.operators.joins import LookupJoin
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme, with_patient_keys
from visitledger.plans.verification.answers import clean_survey
from visitledger.plans.verification.linkage import reports_with_verdicts
from visitledger.settings import DEFAULTS, Settings

_INPUT_COLUMNS = (
    "payment_phone",
    "chw_district",
    "report_time",
    "service_date",
    "code",
    "phone_key",
    "name_key",
)

_FEATURES = (
    # Report-level features.
    "sent_at_night",
    "ln(1 + datediff(report_time, service_date))",
    "ln(phone_patients)",
    "phone_shared",
    "phone_key IS NULL",
    "endswith(payment_phone, phone_key)",
    *(f"code = '{code}'" for code in CODE_TRAITS.values()),
    # Worker-level features.
    "night",
    "sunday",
    "rushed",
    "crowded_phone",
    *CODE_TRAITS,
)


def score_reports(
    reports: DataFrame,
    answers: DataFrame,
    train_cutoff: datetime,
    wanted: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return reports matching ``wanted``, with the ``denied`` label where known and the predicted denial ``risk``.

    Reports flagged as ``training`` are not real field work and are excluded.

    Args:
        train_cutoff: Only verdicts on reports before this time are used to fit the model.
        keep: Additional report columns to return.
    """
    flagged = with_patient_keys(reports).withColumn("wanted", wanted)
    with_verdicts = reports_with_verdicts(
        flagged, answers, *_INPUT_COLUMNS, *keep, "training", "wanted"
    ).filter("NOT training")
    phone_usage = stage(summarize_phone_usage(with_verdicts))
    worker_traits = stage(
        compute_worker_traits(with_verdicts, phone_usage).drop("chw_district")
    )

    examples = with_verdicts.withColumns(
        {
            "denied": ~col("confirmed"),
            "lesson": when(
                col("report_time") < timestamp_lit(train_cutoff), ~col("confirmed")
            ),
            "sent_at_night": is_night(col("report_time")),
        }
    ).filter("wanted OR lesson IS NOT NULL")
    with_phone_usage = LookupJoin(with_verdicts, ["phone_key"]).join(
        examples, phone_usage
    )
    features_df = stage(
        LookupJoin(with_verdicts, ["payment_phone"]).join(
            with_phone_usage, worker_traits
        )
    )
    return features_df.filter("wanted").withColumn(
        "risk", fit_probability(features_df, "lesson", _FEATURES)
    )


def false_report_risk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: datetime = datetime(2018, 9, 1),
) -> DataFrame:
    """Train on reports before ``cutoff`` and predict the probability of patient denial for those at or after it."""
    reports = Programme(spark, data_dir).reports(patients=True)
    answers = clean_survey(spark, data_dir, settings)
    scored = score_reports(
        reports, answers, cutoff, wanted=col("report_time") >= timestamp_lit(cutoff)
    )
    return scored.select("message_id", "denied", "risk")
