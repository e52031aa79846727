"""Matches each call to its submission to monitor call centre delay.

A stream-stream join would require a watermark and would match every duplicate of a report to every call about
it. Instead, both feeds are stored in one timeline, and each batch recomputes an as-of join for the affected ids.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, floor, lit, when
from pyspark.sql.streaming import DataStreamWriter

from visitledger.functions.times import interval_lit, seconds_between, time_bucket
from visitledger.operators.ordered import running_min
from visitledger.operators.staging import stage
from visitledger.plans.calls.events import is_call
from visitledger.plans.intake.messages import normalize
from visitledger.sinks.keyed_table import KeyedTable
from visitledger.streaming.base import Stream, earliest
from visitledger.streaming.replay import replay

MAX_CALL_DELAY = timedelta(days=28)

_SUBMITTED = "submitted"
_ENTRY_SCHEMA = "message_id string, event string, event_time timestamp_ntz"
_ENTRY_KEY = ("message_id", "event", "event_time")


def match_calls_to_submissions(timeline: DataFrame) -> DataFrame:
    """Match each call to the earliest submission of its report within ``MAX_CALL_DELAY`` before the call."""
    # Calls are sorted by the start of their lookback window. In descending time order, the running minimum
    # of submission times is then the first submission at or after that start.
    is_submission = col("event") == _SUBMITTED
    event_time = col("event_time")
    sort_time = when(is_submission, event_time).otherwise(
        event_time - interval_lit(MAX_CALL_DELAY)
    )
    matched = running_min(
        timeline,
        "report_time",
        when(is_submission, event_time),
        group=["message_id"],
        order=[sort_time.desc(), is_submission.desc()],
        slice_by=-time_bucket(sort_time, timedelta(minutes=1)),
    )
    wait_seconds = floor(seconds_between(col("report_time"), event_time)).cast("bigint")
    return matched.filter(
        ~is_submission & (col("report_time") <= event_time)
    ).withColumn("wait_seconds", wait_seconds)


def find_affected_ids(new_entries: DataFrame, stored_entries: DataFrame) -> DataFrame:
    """Return the message ids that have a new entry and at least one call, either new or stored."""
    is_call_entry = col("event") != _SUBMITTED
    entries = new_entries.withColumn("new", lit(True)).unionByName(
        stored_entries.filter(is_call_entry).withColumn("new", lit(False))
    )
    flags_by_id = entries.groupBy("message_id").agg(
        (bool_or("new") & bool_or(is_call_entry)).alias("affected")
    )
    return flags_by_id.filter("affected").select("message_id")


class ReportToCall(Stream):
    """Maintains one row per call with a matching submission, updated if an earlier duplicate arrives late."""

    feeds = ("raw_messages", "call_events")

    @cached_property
    def timeline(self) -> KeyedTable:
        return self.table("timeline", _ENTRY_SCHEMA, *_ENTRY_KEY, time="event_time")

    @cached_property
    def pairs(self) -> KeyedTable:
        return self.table(
            "pairs",
            f"{_ENTRY_SCHEMA}, report_time timestamp_ntz, wait_seconds bigint",
            *_ENTRY_KEY,
        )

    def writer(self) -> DataStreamWriter:
        submissions = normalize(self.feed()).selectExpr(
            "message_id", f"'{_SUBMITTED}'", "report_time"
        )
        calls = (
            self.feed("call_events")
            .filter(is_call())
            .select("record.message_id", "event", "event_time")
        )
        return self.for_each_batch(calls.union(submissions).dropna(), self._apply)

    def _apply(self, entries: DataFrame, batch_id: int) -> None:
        self.timeline.upsert(entries.distinct(), batch_id)
        new_entries = self.timeline.changes(batch_id)
        # Calls before the batch's earliest entry cannot change, and the rest look back at most MAX_CALL_DELAY.
        min_event_time = earliest(new_entries, "event_time")
        affected_ids = find_affected_ids(
            new_entries, self.timeline.read(before=batch_id, since=min_event_time)
        )
        recent_entries = self.timeline.read(
            before=batch_id + 1,
            since=min_event_time - MAX_CALL_DELAY,
            matching=affected_ids,
            selective=True,
        )
        pairs = match_calls_to_submissions(stage(recent_entries))
        self.pairs.upsert(pairs.filter(col("event_time") >= min_event_time), batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read()


def stream_report_to_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay submissions and call events to match each call to its submission."""
    return replay(ReportToCall, spark, data_dir)
