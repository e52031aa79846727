"""One-off migrations of the legacy store. Each is idempotent and safe to interrupt and rerun."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, struct

from visitledger.folders import resolve_output_path
from visitledger.functions.columns import condition_labels
from visitledger.plans.calls.events import CALL_FLAGS, aggregate_call_flags
from visitledger.plans.legacy.documents import (
    convert_well_formed_dates,
    extract_call_events,
    recompute_dates,
)
from visitledger.plans.reports.enrichment import Programme
from visitledger.sinks.event_log import EventLog, InsertResult, open_event_log
from visitledger.sinks.keyed_table import KeyedTable
from visitledger.sources.tables import Tables

log = logging.getLogger(__name__)


def open_document_store(documents_df: DataFrame, path: str) -> KeyedTable:
    """Open a writable copy of the documents, creating it on first use. The input table is never modified."""
    store = KeyedTable(
        documents_df.sparkSession, path, documents_df.schema, ["legacy_id"]
    )
    store.upsert(documents_df, 0)
    return store


def backfill_events(documents_df: DataFrame, event_log: EventLog) -> InsertResult:
    """Extract call events from the documents and insert those missing from the event log."""
    insert_result = event_log.insert_absent(
        extract_call_events(documents_df), prefer=["legacy_id"]
    )
    log.info(
        "Submitted %d legacy events, of which %d were new to the log", *insert_result
    )
    return insert_result


def _update_documents(
    store: KeyedTable, updates_df: DataFrame, flag_col: str
) -> DataFrame:
    """Upsert changed documents and return the full table, with ``flag_col`` true for the upserted rows."""
    version = store.latest_version() + 1
    store.upsert(updates_df, version)
    return (
        store.read(with_version=True)
        .withColumn(flag_col, col("commit") == version)
        .drop("commit")
    )


def backfill_dates(store: KeyedTable) -> DataFrame:
    """Recompute each document's date from its submission and return the full table with a ``changed`` flag."""
    recomputed_df = recompute_dates(store.read())
    log.info(
        "%d dates fall back to the report time",
        recomputed_df.filter("fell_back").count(),
    )
    return _update_documents(store, recomputed_df.filter("changed"), "changed")


def convert_dates(store: KeyedTable) -> DataFrame:
    """Convert well-formed date strings to timestamps and return the full table with a ``converted`` flag."""
    return _update_documents(
        store, convert_well_formed_dates(store.read()), "converted"
    )


def _load_document_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> KeyedTable:
    documents_df = Tables(spark, data_dir).read_with_extras("legacy_messages")
    return open_document_store(
        documents_df, f"{resolve_output_path(spark, output_dir)}/legacy_messages"
    )


def event_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill call results from legacy documents into a persisted copy of the event log, and return the log."""
    tables = Tables(spark, data_dir)
    event_log = open_event_log(spark, resolve_output_path(spark, output_dir))
    event_log.start_from(tables.read("call_events"))
    first_new_commit = event_log.next_commit()
    backfill_events(tables.read("legacy_messages"), event_log)
    return event_log.read().selectExpr(
        "event",
        "event_time",
        "record.message_id",
        "record.sender_phone",
        "record.report_time",
        "updates.code AS update_code",
        f"commit >= {first_new_commit} AS inserted",
    )


def legacy_cutover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate legacy call results and return the report flags that jobs using this output folder will see.

    ``gained`` lists the flags set by the persisted event log but not by the input ``call_events`` table.
    """
    output_path = resolve_output_path(spark, output_dir)
    event_backfill(spark, data_dir, output_path)
    programme = Programme(spark, data_dir, output_path)
    input_flags_df = aggregate_call_flags(programme.tables.read("call_events")).select(
        "message_id", struct(*CALL_FLAGS).alias("given")
    )
    gained_flags = condition_labels(
        **{flag: expr(f"{flag} AND given.{flag} IS NOT TRUE") for flag in CALL_FLAGS}
    )
    reports_df = programme.reports(calls=True, endlines=True).join(
        input_flags_df, "message_id", "left"
    )
    output_cols = [
        "message_id",
        "payment_phone",
        "chw_district",
        "service_date",
        "training",
        "invalid",
        *CALL_FLAGS,
    ]
    return reports_df.select(
        *output_cols, array_join(gained_flags, ",").alias("gained")
    )


def date_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the visit date of every legacy document from its original text."""
    documents_df = backfill_dates(_load_document_store(spark, data_dir, output_dir))
    return documents_df.select(
        "legacy_id", "service_date", "service_time", "code", "changed"
    )


def parse_or_keep_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse well-formed date strings in legacy documents, leaving all other values unchanged."""
    documents_df = convert_dates(_load_document_store(spark, data_dir, output_dir))
    return documents_df.select("legacy_id", "service_date", "service_time", "converted")
