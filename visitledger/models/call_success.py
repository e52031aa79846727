"""Predict the probability that a call is answered, based on its timing and the phone's call history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, to_date

from visitledger.functions.identity import phone_key
from visitledger.functions.times import timestamp_lit
from visitledger.models.classifier import fit_probability
from visitledger.operators.joins import lookup_join
from visitledger.operators.staging import stage
from visitledger.plans.calls.events import has_valid_event_time, is_call
from visitledger.sources.tables import Tables

_FEATURES = (
    "phone_key IS NULL",
    "ln(1 + earlier_answers)",
    "ln(1 + earlier_misses)",
    "ln(1 + datediff(event_time, report_time))",
    *(
        f"phone_key IS NOT NULL AND hour(event_time) DIV 2 = {bucket}"
        for bucket in range(12)
    ),
)


def get_call_attempts(call_events: DataFrame) -> DataFrame:
    """Return one row per report and call time. A refusal counts as answered."""
    return (
        call_events.filter(
            is_call() & has_valid_event_time() & isnotnull("record.message_id")
        )
        .groupBy("record.message_id", "event_time")
        .agg(
            expr("bool_or(event <> 'attempted') AS answered"),
            F.min(phone_key(col("record.patient_phone"))).alias("phone_key"),
            F.min("record.report_time").alias("report_time"),
        )
    )


def score_call_attempts(attempts: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Add the answer probability as ``chance``. Planned calls can be included with a null ``answered``.

    Call history features use only the phone's outcomes on earlier days, to prevent data leakage.
    """
    dated_attempts = stage(attempts.withColumn("day", to_date("event_time")))
    prior_days = (
        Window.partitionBy("phone_key")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    phone_history = (
        dated_attempts.filter("phone_key IS NOT NULL")
        .groupBy("phone_key", "day")
        .agg(
            count_if("answered").alias("answers"),
            expr("count_if(NOT answered) AS misses"),
        )
        .select(
            "phone_key",
            "day",
            F.sum("answers").over(prior_days).alias("earlier_answers"),
            F.sum("misses").over(prior_days).alias("earlier_misses"),
        )
    )
    features_df = stage(
        lookup_join(dated_attempts, phone_history, ["phone_key", "day"])
    )
    train_df = features_df.filter(col("event_time") < timestamp_lit(train_cutoff))
    return features_df.withColumn(
        "chance", fit_probability(train_df, "answered", _FEATURES)
    )


def call_success_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2018, 9, 1)
) -> DataFrame:
    """Train on call attempts before ``cutoff`` and predict the answer probability for those at or after it."""
    scored = score_call_attempts(
        get_call_attempts(Tables(spark, data_dir).read("call_events")), cutoff
    )
    return scored.filter(col("event_time") >= timestamp_lit(cutoff)).select(
        "message_id", "event_time", "answered", "chance"
    )
