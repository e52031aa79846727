"""Detection of stale or invalid entries in the stored call queues.

A district's queue is overwritten only when it gets new calls, so stale entries can remain long after the
report was audited or the patient refused consent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.operators.joins import lookup_join
from visitledger.operators.staging import stage
from visitledger.plans.calls.queues import PRACTICE_DISTRICT, kept_entries
from visitledger.plans.calls.quotas import is_auditable
from visitledger.plans.reports.enrichment import Programme
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.queues import queue_store


def find_stale_entries(
    queues: DataFrame, reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return queue entries that should not be called, each with its highest-priority ``reason``.

    Practice entries may be old or already called, but are still flagged if the patient refused consent.
    """
    entry_columns = ["chw_district", "queue_position", "entry_id"]
    entries = stage(
        queues.selectExpr(*entry_columns, "json_tuple(payload, '_id') AS message_id")
    )
    report_statuses = reports.select(
        "message_id", "called", "no_consent", is_auditable(settings).alias("auditable")
    )
    join_keys = ["message_id", "chw_district"]
    first_entries = (
        entries.groupBy(*join_keys)
        .agg(F.min("queue_position").alias("first_entry"))
        .join(report_statuses, "message_id")
    )
    reason_expr = f"""CASE WHEN message_id IS NULL THEN 'unreadable'
                      WHEN first_entry IS NULL THEN 'unknown_report'
                      WHEN no_consent THEN 'refused'
                      WHEN queue_position > first_entry THEN 'repeated'
                      WHEN chw_district = '{PRACTICE_DISTRICT}' THEN NULL
                      WHEN called THEN 'already_called'
                      WHEN auditable IS NOT TRUE THEN 'not_auditable' END AS reason"""
    joined_df = lookup_join(entries, first_entries, join_keys)
    return joined_df.selectExpr(*entry_columns, "message_id", reason_expr).filter(
        "reason IS NOT NULL"
    )


def stale_queue_entries(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Find queued calls that are unnecessary or would reach a patient who refused consent.

    Reads the live queues in the output directory, falling back to the legacy system's entries if none exist yet.
    """
    programme = Programme(spark, data_dir, output_dir)
    store = queue_store(spark, output_dir)
    queues = (
        kept_entries(programme.tables.read("queue_entries"))
        if store.is_new()
        else store.read()
    )
    return find_stale_entries(queues, programme.reports(calls=True), settings)
