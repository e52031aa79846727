"""A table of enriched reports that is updated incrementally, without rereading old submissions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    expr,
    isnotnull,
    struct,
    when,
)

from visitledger.folders import resolve_output_path
from visitledger.functions.columns import condition_labels
from visitledger.functions.times import timestamp_lit
from visitledger.operators.joins import LookupJoin
from visitledger.operators.sieve import BloomFilter
from visitledger.operators.staging import stage
from visitledger.plans.calls.events import CALL_FLAGS, aggregate_call_flags
from visitledger.plans.intake.messages import MESSAGE_FIELDS, normalize
from visitledger.plans.reports.enrichment import (
    ENRICHED_COLUMNS,
    build_sender_lookup,
    flag_after_endline,
    build_full_reports,
)
from visitledger.plans.workers.sheets import Sheets
from visitledger.sinks.keyed_table import KeyedTable
from visitledger.sources.schemas import MESSAGE_SCHEMA
from visitledger.sources.tables import Tables

_WORKER_SCHEMA = (
    "payment_phone string, worker_name string, training_date date, phone_ps string, treat int, "
    "chw_district string, chw_area string, endline timestamp_ntz"
)
_FLAGS_SCHEMA = ", ".join(f"{flag} boolean" for flag in CALL_FLAGS)
_CHANGE_SCHEMA = "action string, changed_columns string, old_payment_phone string"


class ReportStore:
    """Stores enriched reports with metadata about each report's last change.

    Also stores the call flags of all events, since their reports may arrive later, and the last applied sender
    lookup, which is used to find the reports affected by a new sheet.
    """

    def __init__(self, spark: SparkSession, path: str):
        enriched_schema = f"{MESSAGE_SCHEMA}, {_WORKER_SCHEMA}, service_date date, training boolean, invalid boolean, {_FLAGS_SCHEMA}"
        self.reports = KeyedTable(
            spark,
            f"{path}/reports",
            f"{enriched_schema}, {_CHANGE_SCHEMA}",
            ["message_id"],
        )
        self._flags = KeyedTable(
            spark,
            f"{path}/flags",
            f"message_id string, {_FLAGS_SCHEMA}",
            ["message_id"],
        )
        sender_schema = f"sender_phone string, rostered boolean, {_WORKER_SCHEMA}"
        self._senders = KeyedTable(
            spark, f"{path}/senders", sender_schema, ["sender_phone"]
        )

    def update(
        self,
        raw_messages: DataFrame,
        call_events: DataFrame,
        sheets: Sheets,
        version: int,
    ) -> DataFrame:
        """Apply new submissions, events and sheets, and return the changed reports. Idempotent per version."""
        if not self.reports.has(version):
            new_messages = normalize(raw_messages)
            flagged_ids = self._update_flags(call_events, version)
            senders = stage(
                build_sender_lookup(sheets.directory, sheets.crosswalk).select(
                    self._senders.columns
                )
            )
            reattributed_ids = self._reattributed(senders, version)
            old_reports, flags = self._stored(
                new_messages.select("message_id")
                .union(flagged_ids)
                .union(reattributed_ids),
                version,
            )

            submissions = old_reports.select("message_id", *MESSAGE_FIELDS).unionByName(
                new_messages
            )
            sender_join = LookupJoin(
                submissions, ["sender_phone"], spread_by="message_id"
            )
            new_reports = flag_after_endline(
                build_full_reports(submissions, flags, senders, sender_join)
            )
            self.reports.upsert(
                _find_changed_reports(old_reports, new_reports), version
            )
        return self.reports.changes(version)

    def _stored(
        self, affected_ids: DataFrame, version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read the stored reports and flags for the affected IDs. The initial load has no reports to look up."""
        if self.reports.latest_version() is None:
            return self.reports.read(), self._flags.read()
        ids = stage(affected_ids.distinct())
        return stage(self.reports.read(before=version, matching=ids)), self._flags.read(
            matching=ids
        )

    def _update_flags(self, call_events: DataFrame, version: int) -> DataFrame:
        """Merge the call events into the stored flags and return their message IDs."""
        new_flags = stage(aggregate_call_flags(call_events))
        stored_flags = self._flags.read(
            before=version, matching=new_flags.select("message_id")
        )
        flag_aggs = [bool_or(flag).alias(flag) for flag in CALL_FLAGS]
        self._flags.upsert(
            stored_flags.unionByName(new_flags).groupBy("message_id").agg(*flag_aggs),
            version,
        )
        return new_flags.select("message_id")

    def _reattributed(self, senders: DataFrame, version: int) -> DataFrame:
        """Save the sender lookup and return the IDs of reports whose sender record has changed."""
        old_senders = self._senders.read(before=version)
        self._senders.replace(old_senders, senders, version)
        changed_phones = stage(
            old_senders.exceptAll(senders)
            .union(senders.exceptAll(old_senders))
            .select("sender_phone")
            .distinct()
        )
        stored_reports = self.reports.read(before=version).select(
            "message_id", "sender_phone"
        )
        candidates = BloomFilter(changed_phones, ["sender_phone"]).passed(
            stored_reports
        )
        return (
            LookupJoin(stored_reports, ["sender_phone"])
            .join(candidates, changed_phones, "left_semi")
            .select("message_id")
        )


def _find_changed_reports(old_reports: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Return the inserted and updated reports with their change metadata."""
    previous = old_reports.select("message_id", struct(*ENRICHED_COLUMNS).alias("old"))
    changed_columns = condition_labels(
        **{name: ~col(name).eqNullSafe(col("old")[name]) for name in ENRICHED_COLUMNS}
    )
    annotated = new_reports.join(previous, "message_id", "left").withColumns(
        {
            "action": expr("if(old IS NULL, 'inserted', 'updated')"),
            "changed_columns": when(isnotnull("old"), array_join(changed_columns, ",")),
            "old_payment_phone": col("old.payment_phone"),
        }
    )
    return annotated.filter("NOT changed_columns <=> ''")


def incremental_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    initial_load_time: datetime = datetime(2018, 11, 24),
) -> DataFrame:
    """Initialize a report store as of ``initial_load_time``, apply all later data, and return the changes."""
    tables = Tables(spark, data_dir)
    store = ReportStore(spark, f"{resolve_output_path(spark, output_dir)}/report_store")
    raw_messages = tables.read("raw_messages")
    call_events = tables.read("call_events")
    is_initial_message, is_initial_event = (
        (col(time_col) < timestamp_lit(initial_load_time)).eqNullSafe(True)
        for time_col in ("report_date", "event_time")
    )
    store.update(
        raw_messages.filter(is_initial_message),
        call_events.filter(is_initial_event),
        Sheets(tables, uploaded_before=initial_load_time),
        0,
    )
    changes = store.update(
        raw_messages.filter(~is_initial_message),
        call_events.filter(~is_initial_event),
        Sheets(tables),
        1,
    )
    report_columns = [
        "payment_phone",
        "chw_district",
        "service_date",
        "training",
        "invalid",
        *CALL_FLAGS,
    ]
    return changes.select(
        "message_id", "action", "changed_columns", "old_payment_phone", *report_columns
    )
