"""Upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, to_date
from pyspark.sql.types import BooleanType, StructField, StructType

from visitledger.operators.joins import LookupJoin, fits_broadcast
from visitledger.operators.sieve import BloomFilter
from visitledger.operators.staging import stage
from visitledger.sinks.commits import DAY, CommitLog

DELETED = "_deleted"


class KeyedTable:
    """A merge-on-read table with one row per key, where each commit writes only the affected rows.

    The writer assigns increasing version numbers, such as streaming batch ids. Writes are idempotent: each
    version is applied only once. Reads return the latest row for each key. Once ``merge_every`` segments
    accumulate at the same level they are compacted into one, so old rows are rarely rewritten.

    Args:
        time: A column used to limit reads to recent rows. Such a read is correct only for keys
            whose updates have not moved this value from within the requested range to before it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        time: str | None = None,
        merge_every: int = 8,
    ):
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage_schema = StructType(
            [*table_schema, StructField(DELETED, BooleanType())]
        )
        self.key = list(key)
        self.columns = table_schema.names
        self._time = time
        self._merge_every = merge_every
        day = None if time is None else to_date(time)
        self._commits = CommitLog(spark, path, storage_schema, day=day)

    def latest_version(self) -> int | None:
        segments = self._commits.segments()
        return segments[-1].last if segments else None

    def has(self, version: int) -> bool:
        """Return whether a version has been applied. Any version in a compacted segment's range counts as applied."""
        return any(
            segment.first <= version <= segment.last
            for segment in self._commits.segments()
        )

    def read(
        self,
        *,
        before: int | None = None,
        since: Column | None = None,
        matching: DataFrame | None = None,
        selective: bool = False,
        with_version: bool = False,
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Args:
            before: Read the snapshot preceding this version, as needed when replaying a batch. This is
                always possible for the latest version, and for others until they are compacted.
            since: Inclusive lower bound on the time column. The scan skips older rows.
            matching: Keep only rows that match this DataFrame on all its columns, which must be key columns.
            selective: Hint that few rows match. The keys and candidate rows are then staged, so that
                the keys are computed and the table is scanned only once.
            with_version: Include the ``commit`` column, the version that last wrote each row.
        """
        segments = [
            segment
            for segment in self._commits.segments()
            if before is None or segment.first < before
        ]
        if before is not None and segments and segments[-1].last >= before:
            raise ValueError(f"version {before} has been merged with earlier ones")
        rows = self._commits.read([segment.entry for segment in segments])
        if since is not None:
            rows = rows.filter(
                (col(DAY) >= to_date(since)) & (col(self._time) >= since)
            )
        if matching is not None and segments:
            rows = self._matching(rows, matching, selective)
        if len(segments) > 1:
            rows = self._newest(rows)
        current_rows = rows.filter(~col(DELETED)).drop(DELETED, DAY)
        return current_rows if with_version else current_rows.drop("commit")

    def changes(self, version: int) -> DataFrame:
        """Return the rows that a version inserted or updated, except any since removed by compaction."""
        entries = [
            segment.entry
            for segment in self._commits.segments()
            if segment.first <= version <= segment.last
        ]
        commit_rows = self._commits.read(entries).filter(col("commit") == version)
        return commit_rows.filter(~col(DELETED)).drop(DELETED, DAY, "commit")

    def upsert(self, rows: DataFrame, version: int) -> bool:
        """Upsert rows, which must have unique keys, and return whether the version was new.

        A row whose optional ``_deleted`` column is true is a tombstone that deletes its key.
        """
        latest = self.latest_version()
        if latest is not None and version <= latest:
            if self.has(version):
                return False
            raise ValueError(
                f"version {version} is older than the table's version {latest}"
            )
        self._commits.compact(self._merge_every, self._merge)
        self._commits.write(
            rows if DELETED in rows.columns else rows.withColumn(DELETED, lit(False)),
            version,
        )
        return True

    def replace(self, old_rows: DataFrame, new_rows: DataFrame, version: int) -> bool:
        """Replace the stored ``old_rows`` with ``new_rows``, writing only the inserts, updates and deletes."""
        row_struct = f"struct({', '.join(self.columns)})"
        pairs = (
            old_rows.selectExpr(*self.key, f"{row_struct} AS _old")
            .unionByName(
                new_rows.selectExpr(*self.key, f"{row_struct} AS _new"),
                allowMissingColumns=True,
            )
            .groupBy(*self.key)
            .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
        )
        changed_rows = pairs.filter("NOT _old <=> _new").selectExpr(
            "coalesce(_new, _old) AS _row", f"_new IS NULL AS {DELETED}"
        )
        return self.upsert(changed_rows.select("_row.*", DELETED), version)

    def _matching(self, rows: DataFrame, keys: DataFrame, selective: bool) -> DataFrame:
        """Semi-join rows to keys. If the keys are too large to broadcast, a Bloom filter reduces the shuffle."""
        distinct_keys = keys.distinct()
        if selective:
            keys = distinct_keys = stage(distinct_keys)
        if not fits_broadcast(keys):
            candidate_rows = BloomFilter(keys, keys.columns).passed(rows)
            rows = stage(candidate_rows) if selective else candidate_rows
        # Only a partial key can be skewed in the table, so a full-key join needs no table scan to detect hot keys.
        skew_source = keys if set(keys.columns) == set(self.key) else rows
        return LookupJoin(skew_source, keys.columns, nulls_match=True).join(
            rows, distinct_keys, "left_semi"
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(desc("commit"))
        return (
            rows.withColumn("_age", row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _merge(self, rows: DataFrame, is_full_compaction: bool) -> DataFrame:
        """Keep the latest row per key, retaining tombstones while an older segment may still contain the key."""
        latest_rows = self._newest(rows)
        return latest_rows.filter(~col(DELETED)) if is_full_compaction else latest_rows
