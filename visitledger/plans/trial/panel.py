"""Builds the trial's panel of workers by pay period and the summaries derived directly from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, trunc, try_divide

from visitledger.operators.joins import lookup_join
from visitledger.operators.staging import stage
from visitledger.plans.pay.counts import build_closed_periods, count_payable
from visitledger.plans.reports.enrichment import Programme
from visitledger.settings import DEFAULTS, Settings

_PERIOD_KEY = ["payment_phone", "payment_due"]


def build_period_panel(
    directory: DataFrame, counts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each worker's closed periods that started before their endline, with zero counts for idle periods."""
    return (
        build_closed_periods(directory, settings)
        .filter("endline IS NULL OR period_start < endline")
        .join(counts.select(*_PERIOD_KEY, "reports", "counted"), _PERIOD_KEY, "left")
        .fillna(0, ["reports", "counted"])
    )


def read_panel(programme: Programme, settings: Settings) -> DataFrame:
    return build_period_panel(
        programme.sheets.directory,
        count_payable(programme.pay_reports(), settings),
        settings,
    )


def add_history(panel: DataFrame) -> DataFrame:
    """Add the previous period's report count and the number of consecutive idle periods ending with this one."""
    worker_window = Window.partitionBy("payment_phone").orderBy("period_no")
    last_active = F.max(expr("if(reports > 0, period_no, -1)")).over(worker_window)
    return panel.withColumns(
        {
            "previous_reports": lag("reports").over(worker_window),
            "idle_run": (col("period_no") - last_active).cast("bigint"),
        }
    )


def compute_retention(panel: DataFrame) -> DataFrame:
    """Count enrolled, active and reactivated workers per training cohort, arm and period."""
    return (
        add_history(panel)
        .groupBy(
            trunc("training_date", "month").alias("cohort_month"), "treat", "period_no"
        )
        .agg(
            count("*").alias("workers"),
            expr("count_if(reports > 0) AS active"),
            expr("count_if(reports > 0 AND previous_reports = 0) AS returned"),
        )
        .withColumn("active_share", expr("active / workers"))
    )


def rank_teams(panel: DataFrame) -> DataFrame:
    """Return each team's counted reports per month, with its rank and share within its district.

    Ranks are derived from the number of teams at each total, so no task has to sort all of a district's teams.
    """
    partition_keys = ["due_month", "chw_district"]
    # A worker's periods fall due in different months, so the row count equals the distinct worker count.
    teams = stage(
        panel.dropna(subset=["chw_district", "phone_ps"])
        .groupBy(
            trunc("payment_due", "month").alias("due_month"), "chw_district", "phone_ps"
        )
        .agg(
            count("*").alias("workers"),
            expr("count_if(reports > 0) AS active"),
            F.sum("counted").alias("counted"),
        )
    )
    window = Window.partitionBy(*partition_keys)
    rank_lookup = (
        teams.groupBy(*partition_keys, "counted")
        .agg(count("*").alias("teams"))
        .select(
            *partition_keys,
            "counted",
            (
                F.sum("teams").over(window.orderBy(desc("counted"))) - col("teams") + 1
            ).alias("team_rank"),
            try_divide("counted", F.sum(expr("teams * counted")).over(window)).alias(
                "district_share"
            ),
        )
    )
    ranked = lookup_join(teams, rank_lookup, [*partition_keys, "counted"], "inner")
    return ranked.select(*teams.columns, "team_rank", "district_share")


def worker_period_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per worker and pay period served, including idle periods."""
    return add_history(read_panel(Programme(spark, data_dir), settings)).select(
        "payment_phone",
        "period_no",
        "payment_due",
        "treat",
        "phone_ps",
        "chw_district",
        "reports",
        "counted",
        "previous_reports",
        "idle_run",
    )


def worker_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the share of each training cohort still reporting in each subsequent pay period, by arm."""
    return compute_retention(read_panel(Programme(spark, data_dir), settings))


def team_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank supervisors' teams by counted reports within each district and month."""
    return rank_teams(read_panel(Programme(spark, data_dir), settings))
