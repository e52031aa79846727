"""Per-worker reporting features (traits) shared by several models."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    expr,
    xxhash64,
)

from visitledger.functions.times import is_night, time_bucket
from visitledger.operators.joins import LookupJoin
from visitledger.plans.reports.enrichment import Programme

# Maps each trait column to the service code whose share it holds.
CODE_TRAITS = {f"code_{code.lower()}": code for code in "ABCDEFGH"}

# Maximum number of patients sharing a phone that still counts as one household.
_MAX_HOUSEHOLD_SIZE = 4

# More than this many reports in one hour counts as a burst.
_BURST_THRESHOLD = 5


def get_timestamped_field_reports(
    programme: Programme, *, patients: bool = False
) -> DataFrame:
    return programme.field_reports(patients=patients).filter("report_time IS NOT NULL")


def summarize_phone_usage(keyed_reports: DataFrame) -> DataFrame:
    """Count distinct patients per patient phone and flag phones reported by more than one worker."""
    return (
        keyed_reports.filter("phone_key IS NOT NULL")
        .withColumn("worker", xxhash64("payment_phone"))
        .groupBy("phone_key")
        .agg(
            count_distinct("name_key").alias("phone_patients"),
            expr("min(worker) <> max(worker) AS phone_shared"),
        )
    )


def _compute_trait_shares(
    counts: DataFrame, group_cols: list[str], traits: Iterable[str]
) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        F.sum("sent").alias("messages"),
        *(expr(f"sum({trait}) / sum(sent) AS {trait}") for trait in traits),
    )


def compute_worker_traits(
    keyed_reports: DataFrame, phone_usage: DataFrame
) -> DataFrame:
    """Return each worker's number of ``messages`` and the share of them with each trait."""
    worker_cols = ["payment_phone", "chw_district"]
    report_time = col("report_time")
    report_traits = {
        "night": is_night(report_time),
        "sunday": dayofweek(report_time) == 1,
        **{trait: col("code") == code for trait, code in CODE_TRAITS.items()},
    }
    hourly_counts = (
        keyed_reports.groupBy(
            *worker_cols, time_bucket(report_time, timedelta(hours=1))
        )
        .agg(
            count("*").alias("sent"),
            *(count_if(cond).alias(name) for name, cond in report_traits.items()),
        )
        .withColumn("rushed", expr(f"if(sent > {_BURST_THRESHOLD}, sent, 0)"))
    )
    phone_traits = {
        "crowded_phone": f"phone_patients > {_MAX_HOUSEHOLD_SIZE}",
        "shared_phone": "phone_shared",
        "no_phone": "phone_key IS NULL",
    }
    phone_counts = keyed_reports.groupBy("payment_phone", "phone_key").agg(
        count("*").alias("sent")
    )
    phone_trait_counts = (
        LookupJoin(keyed_reports, ["phone_key"])
        .join(phone_counts, phone_usage)
        .withColumns(
            {name: expr(f"if({cond}, sent, 0)") for name, cond in phone_traits.items()}
        )
    )
    return _compute_trait_shares(
        hourly_counts, worker_cols, [*report_traits, "rushed"]
    ).join(
        _compute_trait_shares(phone_trait_counts, ["payment_phone"], phone_traits).drop(
            "messages"
        ),
        "payment_phone",
    )
