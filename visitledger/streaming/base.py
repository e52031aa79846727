"""Base class and helpers for streaming jobs: directory layout, triggers and restart recovery.

No job sets a watermark. Reports can arrive weeks late and migrated events have 1970 timestamps, so a
watermark would drop both.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitledger.folders import short_lived_scratch
from visitledger.operators.joins import LookupJoin
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import build_sender_lookup
from visitledger.plans.workers.sheets import Sheets
from visitledger.session import STREAM_OPTIONS, use_default_options
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.keyed_table import KeyedTable
from visitledger.sources.tables import Tables


class Stream(ABC):
    """Base class for a streaming job and the tables it maintains.

    Args:
        feed_dir: Contains one ``<table>.parquet`` landing directory per feed.
        store_dir: Directory for the job's tables and checkpoint. Restarting with the same directory resumes the job.
        sheets_dir: Contains the sheets, for jobs that need them. They are read once per start.
        max_batch_bytes: Approximate size of the micro-batches into which a backlog is split.
    """

    feeds: tuple[str, ...] = ("raw_messages",)
    uses_endline = False

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        store_dir: str,
        sheets_dir: str | None = None,
        settings: Settings = DEFAULTS,
        max_batch_bytes: int | None = None,
    ):
        self.spark = spark
        self.store_dir = store_dir
        self.settings = settings
        self._feed_dir = feed_dir
        self._sheets_dir = sheets_dir or feed_dir
        self._max_batch_bytes = max_batch_bytes

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current stored result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, or process the backlog and stop if no interval is given.

        State is stored in RocksDB unless the session configures another state store provider.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.writer()
            .option("checkpointLocation", f"{self.store_dir}/checkpoint")
            .trigger(**trigger)
        )
        with use_default_options(self.spark, STREAM_OPTIONS):
            return writer.start()

    def catch_up(self) -> None:
        """Process all files that have landed since the last run."""
        self.start().awaitTermination()

    def feed(self, name: str = "raw_messages") -> DataFrame:
        return Tables(self.spark, self._feed_dir).read_stream(
            name, self._max_batch_bytes
        )

    def for_each_batch(
        self, changes: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Pass each micro-batch of new or updated rows and its id to ``process_batch``, which must be idempotent."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                process_batch(batch_df, batch_id)

        return changes.writeStream.outputMode("update").foreachBatch(
            process_with_cleanup
        )

    def table(
        self, name: str, schema: str, *key_columns: str, time: str | None = None
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.store_dir}/{name}", schema, key_columns, time
        )

    @cached_property
    def senders(self) -> DataFrame:
        """Worker lookup keyed by sender phone, staged to avoid recomputing it from the sheets in every batch."""
        sheets = Sheets(Tables(self.spark, self._sheets_dir))
        workers = sheets.directory if self.uses_endline else sheets.workers
        return stage(build_sender_lookup(workers, sheets.crosswalk))

    def by_sender(self) -> LookupJoin:
        """Build the lookup join to ``senders``. Skewed keys in the data landed so far are spread across all tasks."""
        submissions = Tables(self.spark, self._feed_dir).read_landed("raw_messages")
        return LookupJoin(
            submissions.selectExpr("sender_phone_number AS sender_phone"),
            ["sender_phone"],
        )


def earliest(batch_df: DataFrame, time: str) -> Column:
    """Return the batch's minimum timestamp as a literal for predicate pushdown, or null if the batch is empty."""
    (min_time,) = batch_df.agg(F.min(time).cast("string")).first()
    return lit(min_time).cast("timestamp_ntz")


def coalesce_to_max_time(time: Column) -> Column:
    """Replace null timestamps with a far-future sentinel, so that time-bounded reads never skip those rows."""
    return coalesce(time.cast("timestamp_ntz"), expr("TIMESTAMP_NTZ '9999-12-31'"))


def store_updates(table: KeyedTable, updates: DataFrame, batch_id: int) -> None:
    """Upsert the rows updated by a streaming aggregation, using the batch id as the version."""
    if not table.upsert(updates, batch_id):
        # The rows were committed before a failure, but the batch must still run to advance Spark's state.
        updates.write.format("noop").mode("append").save()
