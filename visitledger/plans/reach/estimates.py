"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches.

Distinct counts use theta sketches. They are exact up to their capacity and, unlike HyperLogLog's streaming
estimator, are unaffected by input order or duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_add,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    trunc,
    when,
    xxhash64,
)

from visitledger.functions.times import hours_between, start_of_day
from visitledger.plans.pay.counts import is_late
from visitledger.plans.reach.patients import PATIENT_KEY
from visitledger.plans.reports.enrichment import Programme, with_patient_keys
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.tables import publish_table
from visitledger.sources.tables import Tables

# 2^14 hashes take at most 128 KB and give a standard error of 0.8%.
_SKETCH_LG_NOM_ENTRIES = 14


def _build_sketch(value: Column) -> Column:
    # Hash first because the sketch ignores empty strings.
    return theta_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), _SKETCH_LG_NOM_ENTRIES
    )


def _estimate_distinct(sketch_column: str) -> Column:
    return theta_sketch_estimate(
        theta_union_agg(sketch_column, _SKETCH_LG_NOM_ENTRIES)
    ).alias(sketch_column)


def estimate_patient_reach(reports: DataFrame) -> DataFrame:
    """Count visits and estimate distinct patients by district and month, by district, and overall."""
    monthly_sketches = (
        with_patient_keys(reports)
        .dropna(subset=[*PATIENT_KEY, "service_date"])
        .groupBy("chw_district", trunc("service_date", "month").alias("service_month"))
        .agg(
            count("*").alias("visits"),
            _build_sketch(concat(*PATIENT_KEY)).alias("patients"),
        )
    )
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'district' ELSE 'total' END"
    )
    return (
        monthly_sketches.rollup("chw_district", "service_month")
        .agg(
            grain.alias("grain"),
            F.sum("visits").alias("visits"),
            _estimate_distinct("patients"),
        )
        .select("grain", "chw_district", "service_month", "visits", "patients")
    )


def daily_sketches(raw_messages: DataFrame) -> DataFrame:
    """Build one bounded-size summary per day, with a message count and sketches of senders and patient phones."""
    return (
        raw_messages.filter("report_date IS NOT NULL")
        .groupBy(to_date("report_date").alias("report_day"))
        .agg(
            count("*").alias("messages"),
            _build_sketch(col("sender_phone_number")).alias("senders"),
            _build_sketch(col("patient_phone_number")).alias("patient_phones"),
        )
    )


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Aggregate the trailing ``window_days`` days, inclusive, for each day that has a summary."""
    return (
        sketches.withColumn("age", expr(f"explode(sequence(0, {window_days - 1}))"))
        .groupBy(date_add("report_day", "age").alias("report_day"))
        .agg(
            F.sum("messages").alias("messages"),
            _estimate_distinct("senders"),
            _estimate_distinct("patient_phones"),
            F.min("age").alias("youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def estimate_reporting_lag(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate reporting lag percentiles per district, in hours from the start of the service date.

    Only reports with a valid entered date are included.
    """
    lag_hours = hours_between(start_of_day(col("service_date")), col("report_time"))
    percentiles = (50, 90, 99)
    return (
        reports.filter("outcome = 'ok' AND report_time IS NOT NULL")
        .groupBy("chw_district")
        .agg(
            count("*").alias("reports"),
            count_if(is_late(settings.pay)).alias("late"),
            percentile_approx(
                lag_hours, [percentile / 100 for percentile in percentiles], 10_000
            ).alias("hours"),
        )
        .withColumns(
            {
                f"p{percentile}_hours": col("hours")[index]
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("hours")
    )


def approx_patient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients served."""
    return estimate_patient_reach(
        Programme(spark, data_dir).field_reports(patients=True)
    )


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish daily sketches and estimate each day's rolling four-week reach from them alone."""
    sketches = daily_sketches(Tables(spark, data_dir).read("raw_messages"))
    return estimate_rolling_reach(
        publish_table(sketches, "daily_sketches", settings.run_time, output_dir)
    )


def approx_reporting_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the lag between visits and their reports, and count reports that miss the pay deadline."""
    return estimate_reporting_lag(Programme(spark, data_dir).field_reports(), settings)
