"""Call outcomes per report and patient phone, derived from the call centre's event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, lit, when

from visitledger.functions.columns import with_pushdown_barrier
from visitledger.functions.identity import phone_key
from visitledger.functions.times import EPOCH, timestamp_lit
from visitledger.operators.joins import lookup_join
from visitledger.plans.intake.messages import deduplicate_messages, normalize
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.tables import quarantine
from visitledger.sources.tables import Tables

# Maps each flag column to the recognized event type that sets it.
CALL_FLAGS = {"called": "called", "attempted": "attempted", "no_consent": "noConsent"}


def is_call() -> Column:
    return col("event").isin(*CALL_FLAGS.values())


def has_valid_event_time() -> Column:
    """Check that ``event_time`` is after the epoch, which migrated events use as a placeholder."""
    return col("event_time") > timestamp_lit(EPOCH)


def aggregate_call_flags(call_events: DataFrame) -> DataFrame:
    """Aggregate events into one row of flags per report in the log. Later events never clear a flag."""
    flag_exprs = [
        expr(f"bool_or(event <=> '{event}') AS {flag}")
        for flag, event in CALL_FLAGS.items()
    ]
    return (
        call_events.filter("record.message_id IS NOT NULL")
        .groupBy("record.message_id")
        .agg(*flag_exprs)
    )


def attach_call_flags(reports: DataFrame, flags: DataFrame) -> DataFrame:
    """Join the output of ``aggregate_call_flags`` to reports with unique ids."""
    return reports.join(flags, "message_id", "left").fillna(False, list(CALL_FLAGS))


def correct_codes(messages: DataFrame, call_events: DataFrame) -> DataFrame:
    """Set each message's ``final_code`` to the latest caller correction, falling back to the original code."""
    corrections = (
        call_events.filter("event = 'called' AND updates.code IS NOT NULL")
        .groupBy("record.message_id")
        .agg(
            expr(
                "max(struct(event_time, upper(updates.code) AS code)).code AS noted_code"
            )
        )
    )
    return (
        messages.join(corrections, "message_id", "left")
        .selectExpr("message_id", "code", "coalesce(noted_code, code) AS final_code")
        .withColumn("corrected", expr("NOT final_code <=> code"))
    )


def count_calls_after_refusal(call_events: DataFrame) -> DataFrame:
    """Count calls to each patient phone after its first consent refusal, across all reports."""
    patient_phone_key = phone_key(col("record.patient_phone"))
    calls = (
        call_events.filter(is_call() & has_valid_event_time())
        .select(
            "event",
            "event_time",
            "record.message_id",
            with_pushdown_barrier(phone_key=patient_phone_key),
        )
        .dropna()
    )
    refusals = (
        calls.filter("event = 'noConsent'")
        .groupBy("phone_key")
        .agg(expr("min(event_time) AS refused_at"))
    )
    return (
        lookup_join(
            calls.filter("event <> 'noConsent'"), refusals, ["phone_key"], "inner"
        )
        .filter("event_time > refused_at")
        .distinct()
        .groupBy("phone_key", "refused_at")
        .agg(
            count("*").alias("later_calls"),
            count_distinct("message_id").alias("reports"),
            F.max("event_time").alias("last_call_at"),
        )
    )


def find_ignored_events(call_events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return events that set no flag on any report, with all original columns and the reason in ``problem``."""
    events = call_events.withColumn("message_id", col("record.message_id"))
    known_ids = submissions.select("message_id", lit(True).alias("known")).distinct()
    rejection_reason = (
        when(isnull("message_id"), "no_id")
        .when(~is_call().eqNullSafe(True), "unknown_event")
        .when(isnull("known"), "unknown_message")
    )
    joined_df = lookup_join(events, known_ids, ["message_id"], measure=False)
    return joined_df.select(
        *call_events.columns, rejection_reason.alias("problem")
    ).filter("problem IS NOT NULL")


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call status flags for every report id in the event log."""
    return aggregate_call_flags(Tables(spark, data_dir).read("call_events"))


def apply_code_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's service code after applying caller corrections."""
    tables = Tables(spark, data_dir)
    return correct_codes(
        deduplicate_messages(normalize(tables.read("raw_messages"))),
        tables.read("call_events"),
    )


def calls_after_refusal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones called again after a consent refusal. The queues prevent this only for the same report."""
    return count_calls_after_refusal(Tables(spark, data_dir).read("call_events"))


def validate_call_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write events that would be silently ignored to a quarantine table and return them."""
    tables = Tables(spark, data_dir)
    call_events = tables.read("call_events")
    rejected_df = find_ignored_events(
        call_events, normalize(tables.read("raw_messages"))
    )
    quarantined_df = quarantine(
        call_events, rejected_df, "call_events", settings.run_time, output_dir
    ).rows
    return quarantined_df.select("event", "event_time", "record.message_id", "problem")
