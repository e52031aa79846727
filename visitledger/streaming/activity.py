"""Streaming jobs for sender activity: sessionization with burst detection, and inactivity alerts.

Both jobs store activity spans per phone. Each micro-batch is merged into the stored spans it can affect,
so a late row can extend a span or merge two. Spark's session windows would require a watermark.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lead, lit
from pyspark.sql.streaming import DataStreamWriter

from visitledger.functions.times import interval_lit
from visitledger.operators.spans import merge_spans, aggregate_slot_spans
from visitledger.operators.staging import stage
from visitledger.sinks.keyed_table import KeyedTable
from visitledger.streaming.base import Stream, earliest
from visitledger.streaming.replay import replay

SESSION_GAP = timedelta(minutes=10)
BURST_MESSAGES = 10
INACTIVITY_THRESHOLD = timedelta(days=14)

_SPAN_SCHEMA = "phone string, first timestamp_ntz, last timestamp_ntz, rows bigint"


def _upsert_spans(
    table: KeyedTable, submissions: DataFrame, max_gap: timedelta, batch_id: int
) -> DataFrame:
    """Merge a batch of (``phone``, ``report_date``) rows into the stored spans and return the batch's spans."""
    batch_spans = stage(
        aggregate_slot_spans(
            submissions, key=["phone"], time="report_date", width=max_gap
        )
    )
    stored_spans = table.read(
        before=batch_id,
        since=earliest(batch_spans, "first") - max_gap,
        matching=batch_spans.select("phone"),
    )
    table.replace(
        stored_spans,
        merge_spans(
            stored_spans.unionByName(batch_spans), key=["phone"], max_gap=max_gap
        ),
        batch_id,
    )
    return batch_spans


class SenderSessions(Stream):
    """Sessionizes submissions by sender phone. Many messages in one session suggest fabricated reports."""

    @cached_property
    def sittings(self) -> KeyedTable:
        return self.table("sittings", _SPAN_SCHEMA, "phone", "first", time="last")

    def writer(self) -> DataStreamWriter:
        submissions = (
            self.feed()
            .selectExpr("sender_phone_number AS phone", "report_date")
            .dropna()
        )
        return self.for_each_batch(submissions, self._apply)

    def _apply(self, submissions: DataFrame, batch_id: int) -> None:
        _upsert_spans(self.sittings, submissions, SESSION_GAP, batch_id)

    def read(self) -> DataFrame:
        return self.sittings.read().selectExpr(
            "phone AS sender_phone",
            "first AS first_report",
            "last AS last_report",
            "rows AS messages",
            f"rows >= {BURST_MESSAGES} AS burst",
        )


class SilentWorkers(Stream):
    """Maintains one alert per worker inactivity period, closed when reports resume or retracted by late data.

    The event-time clock is the latest report time across all senders. Senders not on the roster are grouped
    under a null phone, whose spans advance the clock but raise no alerts.
    """

    @cached_property
    def spans(self) -> KeyedTable:
        return self.table("spans", _SPAN_SCHEMA, "phone", "first", time="last")

    @cached_property
    def alerts(self) -> KeyedTable:
        schema = "payment_phone string, silent_from timestamp_ntz, resumed_at timestamp_ntz, phone_ps string"
        return self.table("alerts", schema, "payment_phone", "silent_from")

    @cached_property
    def clock(self) -> KeyedTable:
        return self.table("clock", "id int, now timestamp_ntz", "id")

    def writer(self) -> DataStreamWriter:
        submissions = self.feed().selectExpr(
            "sender_phone_number AS sender_phone", "report_date"
        )
        rostered_senders = self.senders.filter("rostered").selectExpr(
            "sender_phone", "payment_phone AS phone"
        )
        enriched = self.by_sender().join(
            submissions.dropna(subset="report_date"), rostered_senders
        )
        return self.for_each_batch(enriched, self._apply)

    def _apply(self, submissions: DataFrame, batch_id: int) -> None:
        batch_spans = _upsert_spans(
            self.spans,
            submissions,
            INACTIVITY_THRESHOLD - timedelta(microseconds=1),
            batch_id,
        )
        previous_time = earliest(self.clock.read(before=batch_id), "now")
        clock_update = batch_spans.select(
            lit(0).alias("id"), greatest(F.max("last"), previous_time).alias("now")
        )
        self.clock.upsert(clock_update, batch_id)
        current_time = earliest(self.clock.changes(batch_id), "now")
        # Alerts can change only for workers in this batch and those who just crossed the inactivity threshold.
        recent_spans = self.spans.read(
            before=batch_id + 1,
            since=previous_time - interval_lit(INACTIVITY_THRESHOLD),
        )
        expired_spans = recent_spans.filter(
            col("last") + interval_lit(INACTIVITY_THRESHOLD) <= current_time
        )
        affected_phones = stage(
            batch_spans.select("phone").union(expired_spans.select("phone")).distinct()
        )
        spans = self.spans.read(before=batch_id + 1, matching=affected_phones)
        resumed_at = lead("first").over(Window.partitionBy("phone").orderBy("first"))
        updated_alerts = (
            spans.select(
                col("phone").alias("payment_phone"),
                col("last").alias("silent_from"),
                resumed_at.alias("resumed_at"),
            )
            .filter(
                isnotnull("resumed_at")
                | (
                    col("silent_from") + interval_lit(INACTIVITY_THRESHOLD)
                    <= current_time
                )
            )
            .join(
                self.senders.select("payment_phone", "phone_ps").distinct(),
                "payment_phone",
            )
        )
        stored_alerts = self.alerts.read(
            before=batch_id, matching=affected_phones.toDF("payment_phone")
        )
        self.alerts.replace(stored_alerts, updated_alerts, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay submissions to build sessions per sender phone, with bursts flagged."""
    return replay(SenderSessions, spark, data_dir)


def stream_silent_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay submissions to build supervisor alerts for workers inactive for two weeks."""
    return replay(SilentWorkers, spark, data_dir)
