"""Message volume by day and phone. Resends are included, since these metrics measure traffic rather than visits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, to_date, when

from visitledger.sources.tables import Tables


def count_daily_messages(raw_messages: DataFrame, days: int) -> DataFrame:
    """Count messages with a service code for each of the last ``days`` calendar days, filling gaps with zero."""
    daily_counts = (
        raw_messages.filter("report_date IS NOT NULL")
        .groupBy(to_date("report_date").alias("day"))
        .agg(count("service_code").alias("messages"))
        .orderBy(desc("day"))
        .limit(days)
    )
    calendar_df = daily_counts.selectExpr(
        f"sequence(greatest(min(day), date_sub(max(day), {days - 1})), max(day)) AS calendar",
        "map_from_entries(collect_list(struct(day, messages))) AS counts",
    )
    return calendar_df.selectExpr(
        "explode(calendar) AS report_day", "counts"
    ).selectExpr(
        "report_day", "coalesce(try_element_at(counts, report_day), 0) AS messages"
    )


def find_frequent_phones(phones: DataFrame, min_share: float) -> DataFrame:
    """Return the ``phone`` values that account for at least ``min_share`` of the non-null rows of a single ``kind``.

    A fixed-size frequent-items sketch finds the candidates, and a second scan counts only those. The
    result is exact, and the long tail of phones is never shuffled.
    """
    non_null_df = phones.filter("phone IS NOT NULL")
    (candidates,) = non_null_df.freqItems(["phone"], min_share / 2).first()
    grouped_phones = non_null_df.groupBy(
        "kind", when(col("phone").isin(candidates), col("phone")).alias("phone")
    )
    return (
        grouped_phones.agg(count("*").alias("messages"))
        .withColumn("total", F.sum("messages").over(Window.partitionBy("kind")))
        .filter(
            col("phone").isNotNull() & (col("messages") / col("total") >= min_share)
        )
    )


def daily_message_volume(
    spark: SparkSession, data_dir: str, days: int = 150
) -> DataFrame:
    """Return daily message counts for the last ``days`` days, to show outages and trends."""
    return count_daily_messages(Tables(spark, data_dir).read("raw_messages"), days)


def approx_heavy_phones(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters among sender and patient numbers, such as relay phones and placeholders."""
    raw_messages = Tables(spark, data_dir).read("raw_messages")
    phone_dfs = (
        raw_messages.selectExpr(f"'{kind}' AS kind", f"{kind}_phone_number AS phone")
        for kind in ("sender", "patient")
    )
    return reduce(
        DataFrame.unionByName,
        (find_frequent_phones(phones, share) for phones in phone_dfs),
    )
