"""Gap-based sessionization of timestamps into spans that can be merged incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from visitledger.functions.times import interval_lit, time_bucket


def aggregate_slot_spans(
    df: DataFrame, *, key: Sequence[str], time: str, width: timedelta
) -> DataFrame:
    """Aggregate rows into one span (``first``, ``last``, ``rows``) per key and time bucket.

    This bounds the spans per key by the number of buckets, regardless of row count. To avoid combining
    separate sessions, ``width`` must not exceed the ``max_gap`` later used to merge the spans.
    """
    return (
        df.groupBy(*key, time_bucket(col(time), width).alias("_slot"))
        .agg(
            F.min(time).alias("first"),
            F.max(time).alias("last"),
            count("*").alias("rows"),
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, *, key: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``max_gap`` apart."""
    key_window = Window.partitionBy(*key).orderBy("first", "last")
    previous_max_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", col("first") > previous_max_end + interval_lit(max_gap)
        )
        .withColumn("_run", count_if("_opens").over(key_window))
        .groupBy(*key, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
        )
        .drop("_run")
    )
