"""Predict which active workers are about to stop reporting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, datediff, expr, lit, to_date

from visitledger.models.classifier import fit_probability
from visitledger.models.habits import get_timestamped_field_reports
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme

SPAN_DAYS = 28

_FEATURES = (
    "ln(recent_messages)",
    "ln(recent_days)",
    "ln(1 + previous_days)",
    "quiet_days",
)


def _build_activity_snapshots(reports: DataFrame, cutoff: date, step: int) -> DataFrame:
    """Build a snapshot of each active worker at the cutoff (``rewind`` = 0) and every ``step`` days before it."""
    # A day's activity only affects snapshots from one span before it to three spans after it.
    first = f"floor((before_cut - {3 * SPAN_DAYS}) / {step})"
    last = f"ceil((before_cut + {SPAN_DAYS}) / {step})"
    is_recent = f"ago BETWEEN 1 AND {SPAN_DAYS}"
    return (
        reports.groupBy(
            "payment_phone",
            datediff(lit(cutoff), to_date("report_time")).alias("before_cut"),
        )
        .agg(count("*").alias("messages"))
        .selectExpr(
            "*",
            f"explode(sequence({first} * {step}, {last} * {step}, {step})) AS rewind",
        )
        .filter("rewind >= 0")
        .withColumn("ago", expr("before_cut - rewind"))
        .groupBy("payment_phone", "rewind")
        .agg(
            expr(f"sum(messages) FILTER (WHERE {is_recent}) AS recent_messages"),
            expr(f"count_if({is_recent}) AS recent_days"),
            expr(
                f"count_if(ago BETWEEN {SPAN_DAYS + 1} AND {3 * SPAN_DAYS}) AS previous_days"
            ),
            expr(f"min(ago) FILTER (WHERE {is_recent}) AS quiet_days"),
            expr(f"count_if(ago BETWEEN {1 - SPAN_DAYS} AND 0) = 0 AS dropped"),
        )
        .filter("recent_days > 0")
    )


def predict_dropout_risk(
    reports: DataFrame, cutoff: date, snapshot_interval_days: int = 14
) -> DataFrame:
    """Predict dropout risk at the cutoff, training on all historical snapshots whose outcome was known by then."""
    snapshots = stage(
        _build_activity_snapshots(reports, cutoff, snapshot_interval_days)
    )
    risk = fit_probability(
        snapshots.filter(f"rewind >= {SPAN_DAYS}"), "dropped", _FEATURES
    )
    return snapshots.filter("rewind = 0").select(
        "payment_phone", "recent_messages", "dropped", risk.alias("risk")
    )


def worker_dropout_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 10, 1)
) -> DataFrame:
    """Predict the risk that a worker active in the four weeks before ``cutoff`` sends nothing in the next four."""
    return predict_dropout_risk(
        get_timestamped_field_reports(Programme(spark, data_dir)), cutoff
    )
