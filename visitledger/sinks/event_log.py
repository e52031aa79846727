"""Append-only logs of call centre events."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, nullif, to_date
from pyspark.sql.types import StructType

from visitledger.functions.columns import struct_field_paths, sortable_struct
from visitledger.functions.times import EPOCH
from visitledger.operators.joins import null_safe_join
from visitledger.sinks.commits import DAY, CommitLog
from visitledger.sources.schemas import CALL_EVENT_SCHEMA

EVENT_KEY = ("event", "event_time", "record.message_id")


class InsertResult(NamedTuple):
    """The number of events submitted to the log, and the number inserted after deduplication."""

    submitted: int
    inserted: int


class EventLog:
    """An append-only log of immutable call events.

    Args:
        key: The fields of the deduplication key, as dotted paths. Comparison is null-safe.
        merge_every: The number of same-level segments to compact into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = EVENT_KEY,
        merge_every: int = 8,
    ):
        self._schema = StructType.fromDDL(CALL_EVENT_SCHEMA)
        self._commits = CommitLog(spark, path, self._schema, day=_event_day())
        self._key = {f"_key{i}": col(field) for i, field in enumerate(key)}
        self._known_by_time = "event_time" in key
        self._merge_every = merge_every

    def start_from(self, events: DataFrame) -> None:
        """Bootstrap the log by writing existing events unchanged as commit 0. No-op if it already has commits."""
        if self.next_commit() == 0:
            self._commits.write(events, 0)

    def next_commit(self) -> int:
        return self._commits.next_number()

    def read(self) -> DataFrame:
        """Read all events, each with the ``commit`` that inserted it."""
        return self._commits.read_all().drop(DAY)

    def insert_absent(
        self, events: DataFrame, prefer: Sequence[str] = ()
    ) -> InsertResult:
        """Insert one event for each key that is not already in the log.

        Duplicates are resolved by keeping the first event in ascending ``prefer`` order, with nulls last.
        """
        self._commits.compact(self._merge_every)
        submitted_count, day_filter = _get_count_and_day_filter(events)
        stored_events = self._commits.read_all().filter(
            day_filter if self._known_by_time else lit(True)
        )
        order_cols = {f"_order{i}": col(field) for i, field in enumerate(prefer)}
        deduplicated_events = (
            events.withColumns(self._key | order_cols)
            .groupBy(*self._key)
            .agg(
                F.min(sortable_struct(list(order_cols), self._schema.names)).alias(
                    "chosen"
                )
            )
            .select(*self._key, *struct_field_paths("chosen", self._schema.names))
        )
        existing_keys = (
            stored_events.withColumns(self._key).select(*self._key).distinct()
        )
        new_events = null_safe_join(
            deduplicated_events, existing_keys, list(self._key), "left_anti"
        )
        return InsertResult(
            submitted_count, self._commits.write(new_events, self.next_commit())
        )


def open_event_log(spark: SparkSession, store_dir: str) -> EventLog:
    """Open the log in ``store_dir`` that the backfill and the event stream write to and the jobs read from."""
    return EventLog(spark, f"{store_dir}/call_events")


def _event_day() -> Column:
    """Return the event date. Null timestamps map to the epoch date (1970), which migrated events also use."""
    return greatest(to_date("event_time"), lit(EPOCH.date()))


def _get_count_and_day_filter(events: DataFrame) -> tuple[int, Column]:
    """Return the event count and a filter covering the events' dates, so scans can skip the rest of the log."""
    # Match the epoch date separately, so migrated events do not widen the range to the entire history.
    day = nullif(_event_day(), lit(EPOCH.date()))
    total_count, dated_count, min_day, max_day = events.agg(
        count("*"), count(day), F.min(day), F.max(day)
    ).first()
    day_filter = col(DAY).between(min_day, max_day)
    return total_count, (
        day_filter
        if dated_count == total_count
        else day_filter | (col(DAY) == EPOCH.date())
    )
