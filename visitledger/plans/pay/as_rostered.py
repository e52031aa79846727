"""Point-in-time payroll using the roster in effect at each period's close, so later changes do not alter past pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct

from visitledger.operators.joins import LookupJoin, lookup_join
from visitledger.operators.staging import stage
from visitledger.plans.intake.messages import HEADER_FIELDS, deduplicate_messages
from visitledger.plans.pay.counts import count_payable
from visitledger.plans.pay.schemes import PAYMENT_KEY, compute_payments
from visitledger.plans.reports.enrichment import (
    Programme,
    enrich_messages,
    build_sender_lookup,
    flag_after_endline,
)
from visitledger.plans.workers.sheets import (
    ROSTER,
    WORKER_FIELDS,
    add_endlines,
    parse_roster,
    remap_phone,
    sheet_versions,
)
from visitledger.settings import DEFAULTS, Settings


def _get_roster_entries(
    roster_rows: DataFrame, versions: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return the last ``entry`` per worker and roster version, with that version's ``age`` and timestamps."""
    roster = remap_phone(
        parse_roster(roster_rows).filter("reporting_number IS NOT NULL"),
        crosswalk,
        "reporting_number",
    )
    last_row = max_by(struct(*WORKER_FIELDS), "row_id")
    entries = roster.groupBy("file_id", "payment_phone").agg(last_row.alias("entry"))
    return lookup_join(entries, versions, ["file_id"], "inner")


def _join_effective_roster(counts: DataFrame, roster_entries: DataFrame) -> DataFrame:
    """Join each period to the oldest roster version that lists the worker and was not superseded by period close."""
    return (
        counts.drop("treat", "phone_ps")
        .join(roster_entries, "payment_phone")
        .filter("age = 0 OR replaced_at > CAST(payment_due AS timestamp_ntz)")
        .groupBy("payment_phone", "payment_due", "reports", "counted")
        .agg(expr("max_by(struct(entry.treat, entry.phone_ps, file_id), age) AS terms"))
        .select("payment_phone", "payment_due", "reports", "counted", "terms.*")
    )


def payroll_as_rostered(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute payroll with each period's arm and supervisor taken from the roster in effect at the time.

    Anyone listed in any roster version counts as a worker, with the training date from their latest entry.
    """
    programme = Programme(spark, data_dir)
    tables = programme.tables
    sheets = programme.sheets
    versions = sheet_versions(tables.read("sheet_files")).filter(
        col("prefix") == ROSTER
    )
    roster_entries = stage(
        _get_roster_entries(tables.read("roster_rows"), versions, sheets.crosswalk)
    )
    latest_entries = roster_entries.groupBy("payment_phone").agg(
        min_by("entry", "age").alias("entry")
    )
    workers = latest_entries.select(
        "payment_phone", "entry.*", lit(True).alias("rostered")
    )
    senders = build_sender_lookup(
        add_endlines(workers, sheets.endline, sheets.crosswalk), sheets.crosswalk
    )

    messages = deduplicate_messages(programme.submissions, HEADER_FIELDS)
    reports = flag_after_endline(
        enrich_messages(
            messages, senders, LookupJoin(programme.submissions, ["sender_phone"])
        )
    )
    counts = stage(
        _join_effective_roster(count_payable(reports, settings), roster_entries)
    )
    source_files = counts.selectExpr(
        "'worker' AS role",
        "payment_phone AS number",
        "payment_due",
        "file_id AS roster_file_id",
    )
    payroll = compute_payments(counts, settings.pay).join(
        source_files, list(PAYMENT_KEY), "left"
    )
    return payroll.select(*PAYMENT_KEY, "payment", "reports", "treat", "roster_file_id")
