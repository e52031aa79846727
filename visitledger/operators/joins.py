"""Joins for skewed data, where one key, such as a relay phone, may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType

from visitledger.functions.columns import quoted
from visitledger.operators.staging import stage

# Minimum share of rows for a key to count as hot, which caps the number of hot keys at 1,000. Adaptive
# query execution handles milder skew by splitting oversized partitions.
_MIN_HOT_KEY_SHARE = 0.001

_HASHABLE_TYPES = (StringType, NumericType, DateType, TimestampNTZType)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's source tables is within Spark's broadcast threshold.

    This is an upper bound for any result with no more rows than its inputs. Spark's own estimate multiplies
    the sizes of joined tables, so it rejects even tiny results. A source of unknown size never fits.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(index).computeStats().sizeInBytes()))
        for index in range(sources.size())
    )
    return threshold >= 0 and sum(sizes) <= threshold


def _is_table_scan(df: DataFrame) -> bool:
    """Return whether the DataFrame is a plain table scan, whose size is therefore known."""
    return df._jdf.queryExecution().analyzed().children().isEmpty()


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on identically named columns, using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


class LookupJoin:
    """Joins large, possibly skewed fact tables to dimensions on a fixed set of join keys.

    A dimension that passes ``fits_broadcast`` is broadcast. Otherwise both sides are shuffled: rows with a
    hot key are salted across all partitions, and only the dimension rows for those keys are replicated. Hot keys
    are detected lazily, in a single scan of ``key_source``. This can be any table with the same key distribution
    as the facts, such as a stream's source files; it affects partition balance but never the result.

    Args:
        nulls_match: Whether to compare join keys with null-safe equality.
        spread_by: An optional column, unique among the facts, to derive the salt from. Filters can be pushed
            down below this salt, but not below the default one.
    """

    def __init__(
        self,
        key_source: DataFrame,
        on: Sequence[str],
        *,
        nulls_match: bool = False,
        spread_by: str | None = None,
    ):
        self._traffic = key_source
        self._on = list(on)
        self._nulls_match = nulls_match
        self._spread_by = spread_by

    def join(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        how: str = "left",
        *,
        measure: bool = True,
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join. The dimension must have no more rows than its sources.

        Args:
            measure: Stage a dimension derived from large tables to check whether it is small enough to broadcast.
                Disable this for a dimension with as many rows as its sources.
        """
        can_broadcast = fits_broadcast(dimension)
        if measure and not can_broadcast and not _is_table_scan(dimension):
            dimension = stage(dimension)
            can_broadcast = fits_broadcast(dimension)
        if can_broadcast:
            return self._join(facts, broadcast(dimension), self._on, how)
        salted_facts = facts.withColumn("_salt", self._salt(facts))
        replicated_dimension = dimension.withColumn(
            "_salt", explode(sequence(lit(0), self._salts - 1))
        )
        return self._join(
            salted_facts, replicated_dimension, [*self._on, "_salt"], how
        ).drop("_salt")

    def is_hot(self) -> Column:
        """Return a predicate for rows whose key may be too frequent for a single task."""
        return self._salts > 1

    def _join(
        self, left: DataFrame, right: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        return (
            null_safe_join(left, right, on, how)
            if self._nulls_match
            else left.join(right, on, how)
        )

    def _salt(self, facts: DataFrame) -> Column:
        """Return a salt that is stable across task retries. The partition id helps distribute identical rows."""
        if self._spread_by is None:
            hash_cols = (
                quoted(field.name)
                for field in facts.schema
                if isinstance(field.dataType, _HASHABLE_TYPES)
            )
            row_hash = F.hash(spark_partition_id(), *hash_cols)
        else:
            row_hash = F.hash(self._spread_by)
        return when(self._salts > 1, pmod(row_hash, self._salts)).otherwise(0)

    @cached_property
    def _salts(self) -> Column:
        """The number of salt buckets for a row's key."""
        num_partitions = get_shuffle_partitions(self._traffic)
        key_hash = f"xxhash64({', '.join(self._on)})"
        min_support = max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
        (hot_keys,) = (
            self._traffic.selectExpr(f"{key_hash} AS key")
            .freqItems(["key"], min_support)
            .first()
        )
        return (
            expr(
                f"if({key_hash} IN ({', '.join(map(str, hot_keys))}), {num_partitions}, 1)"
            )
            if hot_keys
            else lit(1)
        )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    measure: bool = True,
) -> DataFrame:
    """Perform a one-off ``LookupJoin``, detecting hot keys from the fact table itself."""
    return LookupJoin(facts, on, nulls_match=nulls_match).join(
        facts, dimension, how, measure=measure
    )
