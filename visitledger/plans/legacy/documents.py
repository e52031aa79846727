"""Migrate and reconcile the legacy store, which holds one document per report with embedded call results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from visitledger.functions.dates import parse_dotted_date, typed_date
from visitledger.functions.times import EPOCH, start_of_day, timestamp_lit
from visitledger.plans.calls.events import (
    CALL_FLAGS,
    attach_call_flags,
    aggregate_call_flags,
)
from visitledger.plans.intake.messages import message_columns, normalize
from visitledger.sources.tables import Tables


def _add_message_record(documents: DataFrame) -> DataFrame:
    """Keep documents with an original submission and add it as a ``record`` struct in the message schema."""
    record = struct(*message_columns("original_entry."))
    return documents.filter("original_entry IS NOT NULL").withColumn("record", record)


def extract_call_events(documents: DataFrame) -> DataFrame:
    """Convert embedded call results to events. Only attempts have timestamps; other events use the epoch."""

    def build_event(event: str, event_time: Column) -> Column:
        return struct(lit(event).alias("event"), event_time.alias("event_time"))

    flag_events = array(
        when(col("called"), build_event("called", timestamp_lit(EPOCH))),
        when(col("no_consent"), build_event("noConsent", timestamp_lit(EPOCH))),
    )
    attempt_events = transform(
        coalesce("attempts", array()), lambda ts: build_event("attempted", ts)
    )
    return (
        _add_message_record(documents)
        .select(
            "legacy_id",
            "record",
            "code",
            inline(concat(array_compact(flag_events), attempt_events)),
        )
        .selectExpr(
            "event",
            "event_time",
            "record",
            "if(event = 'called', struct(code), NULL) AS updates",
            "legacy_id",
        )
    )


def recompute_dates(documents: DataFrame) -> DataFrame:
    """Keep documents with a submission and re-parse their dates from it, adding ``changed`` and ``fell_back``.

    Dates that cannot be parsed or are later than the report fall back to the report time.
    """
    parsed_time = start_of_day(typed_date(col("original_entry.service_date")))
    report_time = col("original_entry.report_date")
    use_fallback = isnull("typed") | (col("typed") > report_time).eqNullSafe(True)
    service_time = when(use_fallback, report_time).otherwise(col("typed"))
    updates = {
        "service_date": lit(None).cast("string"),
        "service_time": service_time,
        "changed": isnotnull("service_date")
        | ~service_time.eqNullSafe(col("service_time")),
        "fell_back": use_fallback,
    }
    with_entry = documents.filter("original_entry IS NOT NULL")
    return (
        with_entry.withColumn("typed", parsed_time).withColumns(updates).drop("typed")
    )


def convert_well_formed_dates(documents: DataFrame) -> DataFrame:
    """Keep documents whose ``service_date`` is in strict ``day.month.year`` format and convert it to a timestamp."""
    parsed = parse_dotted_date(col("service_date"))
    updates = {
        "service_date": lit(None).cast("string"),
        "service_time": start_of_day(parsed),
    }
    return documents.filter(parsed.isNotNull()).withColumns(updates)


def find_unmigrated_reports(
    documents: DataFrame, submissions: DataFrame, call_flags: DataFrame
) -> DataFrame:
    """Return reports whose submission or call result exists only in the legacy store."""
    legacy = (
        _add_message_record(documents)
        .groupBy("record.message_id")
        .agg(
            count("*").alias("documents"),
            expr("bool_or(called IS TRUE) AS legacy_called"),
            expr("bool_or(no_consent IS TRUE) AS legacy_no_consent"),
            expr("bool_or((size(attempts) > 0) IS TRUE) AS legacy_attempted"),
        )
    )
    raw_counts = submissions.groupBy("message_id").agg(count("*").alias("raw_copies"))
    comparison = attach_call_flags(
        legacy.join(raw_counts, "message_id", "left"), call_flags
    ).selectExpr(
        "message_id",
        "documents",
        "coalesce(raw_copies, 0) AS raw_copies",
        *(
            f"legacy_{flag} AND NOT {flag} AS {flag}_missing"
            for flag in ("called", "no_consent", "attempted")
        ),
    )
    return comparison.filter(
        " OR ".join(["raw_copies = 0", *(f"{flag}_missing" for flag in CALL_FLAGS)])
    )


def legacy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data that would be lost if the legacy store were decommissioned today."""
    tables = Tables(spark, data_dir)
    return find_unmigrated_reports(
        tables.read("legacy_messages"),
        normalize(tables.read("raw_messages")),
        aggregate_call_flags(tables.read("call_events")),
    )
