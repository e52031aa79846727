"""An append-only Parquet table stored as numbered, immutable commit folders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import DateType, LongType, StructField, StructType

from visitledger.folders import Folder
from visitledger.functions.columns import quoted
from visitledger.sources.tables import create_empty_df

DAY = "_day"


class Segment(NamedTuple):
    """A folder containing commits ``first`` through ``last``, which have been compacted ``level`` times."""

    first: int
    last: int
    level: int
    entry: str


class CommitLog:
    """A single-writer, multi-reader log of numbered commits under one path.

    A commit becomes visible once its folder is marked complete. Commits are atomic: a writer that retries one
    after a failure finds it either complete or absent, so stores built on this log are safe to restart. Every
    row records its ``commit`` number, which compaction preserves.

    Args:
        day: A date expression stored as ``_day`` and used to sort each file. Filtering on it enables row group
            pruning, which Spark does not do for TIMESTAMP_NTZ columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        day: Column | None = None,
    ):
        self.folder = Folder(spark, path)
        day_fields = [] if day is None else [StructField(DAY, DateType())]
        self._schema = StructType(
            [*schema, *day_fields, StructField("commit", LongType())]
        )
        self._partition_by = list(partition_by)
        self._day = day

    def _listing(self) -> tuple[list[Segment], list[Segment]]:
        """List the active segments, oldest first, and the segments superseded by compaction."""
        published = self.folder.published("commit-*")
        all_segments = [
            Segment(*map(int, name.split("-")[1:]), entry)
            for name, entry in published.items()
        ]
        active, superseded = [], []
        for segment in sorted(
            all_segments, key=lambda segment: (segment.first, -segment.last)
        ):
            (
                superseded if active and segment.last <= active[-1].last else active
            ).append(segment)
        return active, superseded

    def segments(self) -> list[Segment]:
        return self._listing()[0]

    def next_number(self) -> int:
        return max((segment.last for segment in self.segments()), default=-1) + 1

    def write(self, rows: DataFrame, number: int) -> int:
        """Publish the rows as a new commit and return the row count."""
        metrics = Observation()
        commit_rows = rows.withColumn("commit", lit(number).cast("bigint"))
        self._publish(
            self._as_stored(commit_rows).observe(metrics, count("*").alias("rows")),
            number,
            number,
            0,
        )
        return metrics.get["rows"]

    def compact(
        self,
        fan_in: int,
        merge_fn: Callable[[DataFrame, bool], DataFrame] | None = None,
    ) -> None:
        """Repeatedly compact the newest ``fan_in`` segments into one while they are at the same level.

        This keeps rewrites per row and folders per read logarithmic in the number of commits. Superseded
        segments are deleted on the next call, which gives in-flight readers a grace period of one commit.

        Args:
            merge_fn: Takes the rows and whether their segments include the first commit. Returns the rows to keep.
        """
        active, superseded = self._listing()
        for segment in superseded:
            self.folder.remove_own(segment.entry)
        while len(active) >= fan_in and active[-fan_in].level == active[-1].level:
            rows = self.read([segment.entry for segment in active[-fan_in:]])
            merged_rows = (
                rows if merge_fn is None else merge_fn(rows, len(active) == fan_in)
            )
            self._publish(
                self._as_stored(merged_rows),
                active[-fan_in].first,
                active[-1].last,
                active[-1].level + 1,
            )
            active = self.segments()

    def read(self, entries: Sequence[str]) -> DataFrame:
        """Read the given segments, or partitions within them, without the partition columns."""
        schema = StructType(
            [field for field in self._schema if field.name not in self._partition_by]
        )
        if not entries:
            return create_empty_df(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*map(self.folder.child, entries))

    def read_all(self) -> DataFrame:
        return self.read([segment.entry for segment in self.segments()])

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        if self._day is not None:
            rows = rows.withColumn(DAY, self._day).sortWithinPartitions(DAY)
        return rows.select(*map(quoted, self._schema.names))

    def _publish(
        self, rows: DataFrame, first_commit: int, last_commit: int, level: int
    ) -> None:
        with self.folder.publishing(
            f"commit-{first_commit}-{last_commit}-{level}"
        ) as path:
            rows.write.partitionBy(*self._partition_by).parquet(path)
