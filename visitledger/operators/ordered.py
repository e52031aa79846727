"""Row numbers, running aggregates and medians for groups too large for one task.

A standard window sends an entire group to one task. These operators split each group into ordered slices
and use each slice as a window partition. Only one summary row per slice is combined across the group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    spark_partition_id,
    struct,
)

from visitledger.operators.staging import stage


def _add_slice_aggregates(
    df: DataFrame,
    agg_func: Callable[[Column], Column],
    value: Column,
    group: Sequence[str],
    slice_by: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the running aggregate within each slice, plus aggregates over preceding slices and the whole group."""
    sliced_df = df.withColumn("_cell", struct(*group, slice_by.alias("_slice")))
    group_window = Window.partitionBy(*(f"_cell.{key}" for key in group))
    preceding_window = group_window.orderBy("_cell._slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary_agg = agg_func(col("_summary"))
    summaries = (
        sliced_df.groupBy("_cell")
        .agg(agg_func(value).alias("_summary"))
        .select(
            "_cell",
            summary_agg.over(preceding_window).alias("_earlier"),
            summary_agg.over(group_window).alias("_whole"),
        )
    )
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.withColumn("_within", agg_func(value).over(running_window))
        .join(summaries, "_cell")
        .drop("_cell")
    )


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    *,
    group: Sequence[str] = (),
    order: Sequence[Column | str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1.

    ``slice_by`` must be non-decreasing in the sort order. If omitted, range partitioning creates balanced
    slices. These are staged so that the sampled boundaries cannot change between the two scans of the data.
    """
    if slice_by is None:
        df = stage(
            df.repartitionByRange(*group, *order).withColumn(
                "_range", spark_partition_id()
            )
        )
        slice_by = col("_range")
    counts_df = _add_slice_aggregates(df, F.sum, lit(1), group, slice_by, order)
    numbered_df = counts_df.withColumn(
        output_col, expr("_within + coalesce(_earlier, 0)")
    )
    return numbered_df.drop("_within", "_earlier", "_whole", "_range")


def running_min(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    group: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
) -> DataFrame:
    """Add the inclusive running minimum per group. ``slice_by`` must be non-decreasing in the sort order."""
    aggregated_df = _add_slice_aggregates(df, F.min, value, group, slice_by, order)
    return aggregated_df.withColumn(output_col, least("_within", "_earlier")).drop(
        "_within", "_earlier", "_whole"
    )


def exact_median(
    df: DataFrame,
    output_col: str,
    value_col: str,
    *,
    group: Sequence[str],
    slice_width: float,
) -> DataFrame:
    """Compute the exact median of each group with non-null values, averaging the middle two for even counts.

    Avoids Spark's built-in ``median``, which holds all of a group's distinct values in one task's memory.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group, value_col)
        .agg(count("*").alias("_rows"))
    )
    slice_by = floor(col(value_col) / slice_width)
    counts_df = _add_slice_aggregates(
        histogram, F.sum, col("_rows"), group, slice_by, [value_col]
    )
    return (
        counts_df.withColumn("_through", expr("_within + coalesce(_earlier, 0)"))
        .filter("2 * (_through - _rows) <= _whole AND _whole <= 2 * _through")
        .groupBy(*group)
        .agg(avg(value_col).alias(output_col))
    )
