"""Streaming per-worker aggregates that support retractions.

A late duplicate can reassign a report to another worker, and a consent refusal excludes it from the audit. Each
report's current contribution is therefore stored, and each batch applies only its deltas to the totals.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit
from pyspark.sql.streaming import DataStreamWriter

from visitledger.functions.columns import struct_field_paths, sortable_struct
from visitledger.operators.staging import stage
from visitledger.plans.calls.quotas import add_needed_calls, is_auditable
from visitledger.plans.intake.messages import (
    HEADER_FIELDS,
    deduplicate_messages,
    normalize,
)
from visitledger.plans.pay.counts import assign_pay_status
from visitledger.plans.pay.schemes import worker_payment
from visitledger.plans.reports.enrichment import enrich_messages, flag_after_endline
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.keyed_table import DELETED, KeyedTable
from visitledger.streaming.base import (
    Stream,
    earliest,
    coalesce_to_max_time,
    store_updates,
)
from visitledger.streaming.replay import replay


class IncrementalAggregate(Stream):
    """Incrementally sums per-report ``measures`` by ``key``. The first measure must be the report count."""

    key: dict[str, str]
    measures: tuple[str, ...]
    derived: str

    @abstractmethod
    def changed_contributions(self) -> DataFrame:
        """Return a streaming DataFrame of updated report contributions.

        The columns are ``message_id``, ``report_time``, the key, the measures (all 0 for an excluded report)
        and ``revised`` (false if only one input record has been seen for the report so far).
        """

    @abstractmethod
    def derive(self, totals: DataFrame) -> DataFrame:
        """Add the ``derived`` columns to the summed measures."""

    @cached_property
    def contributions(self) -> KeyedTable:
        schema = f"message_id string, report_time timestamp_ntz, revised boolean, {self._columns}"
        return self.table("contributions", schema, "message_id", time="report_time")

    @cached_property
    def totals(self) -> KeyedTable:
        return self.table("totals", f"{self._columns}, {self.derived}", *self.key)

    @property
    def _columns(self) -> str:
        column_types = self.key | dict.fromkeys(self.measures, "bigint")
        return ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )

    def writer(self) -> DataStreamWriter:
        return self.for_each_batch(self.changed_contributions(), self._apply)

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        has_reports = col(self.measures[0]) != 0
        timestamped = updates.withColumn(
            "report_time", coalesce_to_max_time(col("report_time"))
        )
        store_updates(
            self.contributions,
            timestamped.filter(has_reports | col("revised")),
            batch_id,
        )
        new_contributions = self.contributions.changes(batch_id)
        # A report takes the time of its earliest duplicate, so its stored report_time is never before the new one.
        revised = new_contributions.filter("revised")
        previous_contributions = self.contributions.read(
            before=batch_id,
            since=earliest(revised, "report_time"),
            matching=revised.select("message_id"),
        )
        retractions = previous_contributions.withColumns(
            {name: -col(name) for name in self.measures}
        )
        deltas = stage(
            self._sum(new_contributions.unionByName(retractions).filter(has_reports))
        )
        stored_totals = self.totals.read(
            before=batch_id, matching=deltas.select(*self.key)
        )
        totals = self.derive(
            self._sum(stored_totals.select(deltas.columns).unionByName(deltas))
        )
        self.totals.upsert(totals.withColumn(DELETED, ~has_reports), batch_id)

    def _sum(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in self.measures)
        )


class PayAccrual(IncrementalAggregate):
    """Maintains each worker's earnings per pay period, including the open period."""

    uses_endline = True
    key = {"payment_phone": "string", "payment_due": "date"}
    measures = ("reports",)
    derived = "accrued bigint"

    def changed_contributions(self) -> DataFrame:
        messages = deduplicate_messages(normalize(self.feed()), HEADER_FIELDS)
        reports = flag_after_endline(
            enrich_messages(messages, self.senders, self.by_sender())
        )
        return assign_pay_status(reports, self.settings).selectExpr(
            "message_id",
            "report_time",
            "copies > 1 AS revised",
            *self.key,
            "bigint(payment_due IS NOT NULL) AS reports",
        )

    def derive(self, totals: DataFrame) -> DataFrame:
        scheme = self.settings.pay
        with_treatment_arm = totals.join(
            self.senders.select("payment_phone", "treat").distinct(),
            "payment_phone",
            "left",
        )
        capped = with_treatment_arm.withColumn(
            "counted", least("reports", lit(scheme.cap))
        )
        return capped.withColumn("accrued", worker_payment(scheme))

    def read(self) -> DataFrame:
        return self.totals.read().withColumn(
            "closed", col("payment_due") <= self.settings.run_day
        )


class CallQuotas(IncrementalAggregate):
    """Maintains each worker's audit quota from submissions and call events.

    Both feeds update the same per-report state, so the result does not depend on arrival order.
    """

    feeds = ("raw_messages", "call_events")
    key = {"payment_phone": "string"}
    measures = ("reports", "called")
    derived = "chw_district string, needed bigint"

    def changed_contributions(self) -> DataFrame:
        submissions = normalize(self.feed()).select(
            "message_id", sortable_struct(HEADER_FIELDS).alias("copy")
        )
        events = self.feed("call_events").select("record.message_id", "event").dropna()
        report_states = (
            submissions.unionByName(
                events.filter("event IN ('called', 'noConsent')"),
                allowMissingColumns=True,
            )
            .groupBy("message_id")
            .agg(
                F.min("copy").alias("kept"),
                expr("count(*) > 1 AS revised"),
                expr("bool_or(event <=> 'called') AS called"),
                expr("bool_or(event <=> 'noConsent') AS no_consent"),
            )
            .select(
                "message_id",
                "revised",
                "called",
                "no_consent",
                *struct_field_paths("kept", HEADER_FIELDS),
            )
        )
        is_eligible = is_auditable(self.settings).eqNullSafe(True)
        return enrich_messages(report_states, self.senders, self.by_sender()).select(
            "message_id",
            "report_time",
            "revised",
            "payment_phone",
            is_eligible.cast("bigint").alias("reports"),
            (is_eligible & col("called")).cast("bigint").alias("called"),
        )

    def derive(self, totals: DataFrame) -> DataFrame:
        districts = self.senders.select("payment_phone", "chw_district").distinct()
        return add_needed_calls(
            totals.join(districts, "payment_phone", "left"), self.settings
        )

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "payment_phone", "chw_district", "reports", "called", "needed"
        )


def stream_pay_accrual(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay submissions to compute each worker's current earnings."""
    return replay(PayAccrual, spark, data_dir, settings)


def stream_call_quotas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay submissions and call events to compute the current audit quotas."""
    return replay(CallQuotas, spark, data_dir, settings)
