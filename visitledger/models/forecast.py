"""Forecast each district's daily report volume.

A single district is too noisy to estimate weekly seasonality or a trend, so both are estimated across the
whole programme. Each district has its own level: an exponentially weighted mean over its full history,
which favours recent days.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    datediff,
    expr,
    lit,
    posexplode,
    to_date,
)

from visitledger.models.habits import get_timestamped_field_reports
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme

# Decay half-lives for the level and trend, and for weekly seasonality, which changes more slowly.
_HALF_LIFE_DAYS = 14
_SEASONALITY_HALF_LIFE_DAYS = 56

# Maximum absolute weekly change in log volume to extrapolate.
_MAX_TREND = 0.1


def _weighted_medians(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    order = values.argsort(axis=0, kind="stable")
    median_indices = (2 * weights[order].cumsum(axis=0) >= weights.sum()).argmax(axis=0)
    return np.take_along_axis(values, order, axis=0)[
        median_indices, np.arange(values.shape[1])
    ]


def _forecast_relative_volume(
    daily_totals: dict[int, int], days: np.ndarray
) -> np.ndarray:
    """Return the relative volume at each day offset from the cutoff. Medians dampen outages and backlogs."""
    weeks = np.array(sorted({day // 7 for day in daily_totals}))
    if len(weeks) < 2:
        return np.ones(len(days))
    counts = np.array(
        [
            [daily_totals.get(7 * week + weekday, 0) for weekday in range(7)]
            for week in weeks
        ]
    )
    weekly_totals = counts.sum(axis=1)
    ages = 7 * (weeks[-1] - weeks)
    seasonality = _weighted_medians(
        (counts + 1) / (weekly_totals[:, None] + 7),
        2.0 ** (-ages / _SEASONALITY_HALF_LIFE_DAYS),
    )
    (variance, covariance), _ = np.cov(
        weeks, np.log(weekly_totals), aweights=2.0 ** (-ages / _HALF_LIFE_DAYS), ddof=0
    )
    trend = np.clip(covariance / max(variance, 1e-9), -_MAX_TREND, _MAX_TREND)
    # The exponent is capped only to prevent overflow on dates mistyped by centuries.
    return seasonality[days % 7] * np.exp(np.minimum(trend * days / 7, 100))


def forecast_volume(reports: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Forecast ``horizon`` days from the cutoff, with actual counts and a baseline that repeats the last week."""
    daily_counts = stage(
        reports.filter("chw_district IS NOT NULL")
        .groupBy(
            "chw_district", datediff(to_date("report_time"), lit(cutoff)).alias("day")
        )
        .agg(count("*").alias("reports"))
    )
    daily_totals = dict(
        daily_counts.filter("day < 0").groupBy("day").sum("reports").collect()
    )
    days = np.arange(min(daily_totals, default=-1), horizon)
    relative_volume = _forecast_relative_volume(daily_totals, days)
    exposure = np.sum(relative_volume * 2.0 ** (days / _HALF_LIFE_DAYS), where=days < 0)
    weighted_count = f"reports * pow(2, day / {_HALF_LIFE_DAYS})"
    predictions = (
        daily_counts.filter("day < 0")
        .groupBy("chw_district")
        .agg(F.sum(expr(weighted_count)).alias("level"))
        .select(
            "*",
            posexplode(lit((relative_volume[days >= 0] / exposure).tolist())).alias(
                "day", "factor"
            ),
        )
        .withColumn("week_earlier", expr("day % 7 - 7"))
    )
    return (
        predictions.join(
            daily_counts.toDF("chw_district", "day", "actual"),
            ["chw_district", "day"],
            "left",
        )
        .join(
            daily_counts.toDF("chw_district", "week_earlier", "baseline"),
            ["chw_district", "week_earlier"],
            "left",
        )
        .fillna(0, ["actual", "baseline"])
        .select(
            "chw_district",
            date_add(lit(cutoff), "day").alias("report_day"),
            "actual",
            "baseline",
            expr("round(level * factor, 6) AS forecast"),
        )
    )


def district_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2018, 11, 17),
    horizon: int = 14,
) -> DataFrame:
    """Forecast each district's daily report volume for caller staffing and cash planning."""
    return forecast_volume(
        get_timestamped_field_reports(Programme(spark, data_dir)), cutoff, horizon
    )
