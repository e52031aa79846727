"""Attributes each message to a worker, corrects its visit date and sets its flags.

Messages are shuffled once, by id, for deduplication. The sheets are merged into one lookup table keyed by
sender phone, so attribution takes a single join regardless of the number of sheets.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, unhex

from visitledger.functions.columns import with_pushdown_barrier, quoted
from visitledger.functions.dates import typed_date
from visitledger.functions.identity import content_id, name_key, phone_key
from visitledger.functions.times import timestamp_lit
from visitledger.operators.joins import LookupJoin, lookup_join
from visitledger.operators.staging import stage
from visitledger.plans.calls.events import (
    CALL_FLAGS,
    attach_call_flags,
    aggregate_call_flags,
)
from visitledger.plans.intake.messages import (
    HEADER_FIELDS,
    MESSAGE_FIELDS,
    PATIENT_FIELDS,
    deduplicate_messages,
    normalize,
)
from visitledger.plans.workers.sheets import WORKER_FIELDS, Sheets
from visitledger.sinks.event_log import open_event_log
from visitledger.sources.tables import Tables

ENRICHED_COLUMNS = (
    "message_id",
    *MESSAGE_FIELDS,
    "payment_phone",
    *WORKER_FIELDS,
    "endline",
    "service_date",
    "training",
    "invalid",
    *CALL_FLAGS,
)

_WORKING_COLUMNS = ("rostered", "typed_date", "outcome")


def build_sender_lookup(workers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Map every ``sender_phone`` in the sheets, retired or current, to its worker."""
    retired_numbers = crosswalk.selectExpr(
        "old_number AS sender_phone", "new_payment_number AS payment_phone"
    )
    current_numbers = workers.withColumn("sender_phone", col("payment_phone"))
    return lookup_join(retired_numbers, workers, ["payment_phone"]).unionByName(
        current_numbers.join(retired_numbers, "sender_phone", "left_anti")
    )


def resolve_dates(messages: DataFrame) -> DataFrame:
    """Use ``typed_date`` if it is between the training and report dates; otherwise fall back to the report date."""
    outcome = expr("""CASE WHEN typed_date IS NULL THEN 'unparsed'
                WHEN typed_date > date(report_time) THEN 'future'
                WHEN typed_date < training_date THEN 'before_training'
                ELSE 'ok' END""")
    service_date = expr("if(outcome = 'ok', typed_date, date(report_time))")
    return messages.withColumn("outcome", outcome).withColumn(
        "service_date", service_date
    )


def flag_training(messages: DataFrame) -> DataFrame:
    """Set ``training`` if the sender is not rostered or the service date is on or before the training date."""
    return messages.withColumn(
        "training", expr("NOT rostered OR (service_date <= training_date) IS TRUE")
    )


def flag_after_endline(messages: DataFrame) -> DataFrame:
    """Flag messages sent at or after the worker's endline as ``invalid``, regardless of the visit date."""
    return messages.withColumn("invalid", expr("(report_time >= endline) IS TRUE"))


def enrich_messages(
    messages: DataFrame, senders: DataFrame, sender_join: LookupJoin | None = None
) -> DataFrame:
    """Add the worker fields, the corrected ``service_date`` and the ``training`` flag. Supports streaming input.

    Args:
        senders: The result of ``build_sender_lookup``.
        sender_join: The join to use when skewed sender keys are cheaper to detect from another DataFrame.
            Required for streaming input.
    """
    parsed = messages.withColumn("typed_date", typed_date(col("og_service_date")))
    joined = (sender_join or LookupJoin(messages, ["sender_phone"])).join(
        parsed, senders
    )
    with_defaults = joined.withColumns(
        {
            "payment_phone": coalesce("payment_phone", "sender_phone"),
            "rostered": expr("rostered IS TRUE"),
        }
    )
    return flag_training(resolve_dates(with_defaults))


def build_full_reports(
    submissions: DataFrame,
    flags: DataFrame | None,
    senders: DataFrame,
    sender_join: LookupJoin,
) -> DataFrame:
    """Return the earliest submission of each message with all fields, its worker and any call ``flags``.

    The id is the largest column and is derived from the fields, so it is packed into 16 bytes for the shuffle by id,
    omitted from the shuffle by sender, and then recomputed. The fields must be unmodified output of ``normalize``.
    """
    binary_id = {"message_id": unhex("message_id")}
    messages = deduplicate_messages(submissions.withColumns(binary_id)).drop("copies")
    if flags is not None:
        valid_flags = flags.filter(col("message_id").rlike(r"\A[0-9a-f]{32}\z"))
        messages = attach_call_flags(messages, valid_flags.withColumns(binary_id))
    message_id = content_id(*map(col, ("og_service_date", *PATIENT_FIELDS)))
    return enrich_messages(messages, senders, sender_join).withColumn(
        "message_id", message_id
    )


def with_patient_keys(reports: DataFrame) -> DataFrame:
    """Add ``phone_key`` and ``name_key``, which together identify a patient."""
    phone = col("patient_phone")
    name = col("patient_name")
    return reports.select(
        "*", with_pushdown_barrier(phone_key=phone_key(phone), name_key=name_key(name))
    )


class Programme:
    """Provides the input tables of a data directory and the intermediate DataFrames built from them.

    Args:
        store_dir: An output directory. Any event log written there by the backfill or event stream is also read.
        until: Exclusive cutoff time for submissions and the input table's call events.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        until: datetime | None = None,
    ):
        self.spark = spark
        self.tables = Tables(spark, data_dir, until)
        self._store_dir = store_dir
        self._shared: DataFrame | None = None
        self._given_senders: DataFrame | None = None

    @cached_property
    def sheets(self) -> Sheets:
        return Sheets(self.tables)

    @cached_property
    def submissions(self) -> DataFrame:
        """All normalized messages, including duplicates."""
        return normalize(self.tables.read("raw_messages"))

    @cached_property
    def call_events(self) -> DataFrame:
        """The union of call events from the input table and the event log. Events in both appear twice."""
        input_events = self.tables.read("call_events")
        if self._store_dir is None:
            return input_events
        return input_events.unionByName(
            open_event_log(self.spark, self._store_dir).read().drop("commit")
        )

    def reports(
        self,
        *,
        patients: bool = False,
        calls: bool = False,
        endlines: bool = False,
        sheets: Sheets | None = None,
    ) -> DataFrame:
        """Return each message's earliest submission with its worker. Only requested data is read and shuffled.

        Args:
            patients: Include the patient's name and phone, and the service code.
            calls: Include the call flags.
            endlines: Include the worker's ``endline`` and the ``invalid`` flag.
            sheets: The sheets to use for attribution. Defaults to the latest ones.
        """
        sheets = sheets or self.sheets
        flags = aggregate_call_flags(self.call_events) if calls else None
        senders = build_sender_lookup(
            sheets.directory if endlines else sheets.workers, sheets.crosswalk
        )
        if patients:
            reports = build_full_reports(
                self.submissions, flags, senders, self._by_sender
            )
        else:
            messages = deduplicate_messages(self.submissions, HEADER_FIELDS).drop(
                "copies"
            )
            # Flags are joined before attribution, while the messages are still partitioned by id.
            reports = enrich_messages(
                attach_call_flags(messages, flags) if calls else messages,
                senders,
                self._by_sender,
            )
        return flag_after_endline(reports) if endlines else reports

    def field_reports(self, *, patients: bool = False) -> DataFrame:
        """Return the reports that are not flagged as training."""
        return self.reports(patients=patients).filter("NOT training")

    def pay_reports(self) -> DataFrame:
        """Return the reports with all columns needed to compute pay."""
        return (
            self.reports(endlines=True)
            if self._shared is None
            else self._shared.select(*ENRICHED_COLUMNS)
        )

    def enriched(self, submissions: DataFrame | None = None) -> DataFrame:
        """Return the reports with every field and flag, followed by any extra roster columns.

        Args:
            submissions: Replacement submissions that are cheaper to shuffle and equivalent for the caller's needs.
        """
        if self._shared is not None:
            return self._shared
        source = self.submissions if submissions is None else submissions
        messages = attach_call_flags(
            deduplicate_messages(source).drop("copies"),
            aggregate_call_flags(self.call_events),
        )
        reports = flag_after_endline(
            enrich_messages(messages, self._senders(), self._by_sender)
        )
        extra_columns = [
            name
            for name in reports.columns
            if name not in ENRICHED_COLUMNS + _WORKING_COLUMNS
        ]
        return reports.select(*ENRICHED_COLUMNS, *map(quoted, extra_columns))

    def as_of(self, until: datetime, submissions: DataFrame) -> Programme:
        """Return a point-in-time view of the programme, excluding ``submissions`` reported at or after ``until``.

        All such views share a single read of the sheets.
        """
        snapshot = Programme(self.spark, self.tables.folder, self._store_dir, until)
        snapshot.submissions = submissions.filter(
            isnull("report_time") | (col("report_time") < timestamp_lit(until))
        )
        snapshot.sheets, snapshot._given_senders = self.sheets, self._staged_senders
        return snapshot

    def share(self) -> None:
        """Materialize the enriched reports once, for reuse by all later jobs that use this instance."""
        # Stage the directory because it is joined twice: for current numbers and for retired ones.
        self._given_senders = build_sender_lookup(
            stage(self.sheets.full_directory), self.sheets.crosswalk
        )
        self._shared = stage(self.enriched())

    @property
    def is_shared(self) -> bool:
        return self._shared is not None

    def with_patients(self, report_subset: DataFrame) -> DataFrame:
        """Populate patient fields for a small, staged subset of ``enriched``. Only matching submissions are shuffled.

        Shared reports already have every field, so they need no further read.
        """
        if self.is_shared:
            return report_subset
        submissions = lookup_join(
            self.submissions,
            report_subset.select("message_id"),
            ["message_id"],
            "left_semi",
        )
        patients = deduplicate_messages(submissions).select(
            "message_id", *PATIENT_FIELDS
        )
        return (
            report_subset.drop(*PATIENT_FIELDS)
            .join(patients, "message_id")
            .select(*map(quoted, report_subset.columns))
        )

    def _senders(self) -> DataFrame:
        if self._given_senders is not None:
            return self._given_senders
        return build_sender_lookup(self.sheets.full_directory, self.sheets.crosswalk)

    @cached_property
    def _staged_senders(self) -> DataFrame:
        return stage(self._senders())

    @cached_property
    def _by_sender(self) -> LookupJoin:
        # Skewed sender keys can be detected from one column of the raw table, without deduplicating it first.
        return LookupJoin(self.submissions, ["sender_phone"], spread_by="message_id")


def enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, attributed and flagged reports, one per message id."""
    return Programme(spark, data_dir).enriched()


def resolve_service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's visit date and the reason the typed date was kept or replaced."""
    reports = Programme(spark, data_dir).reports()
    return reports.select(
        "message_id", "payment_phone", "typed_date", "outcome", "service_date"
    )
