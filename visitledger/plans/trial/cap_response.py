"""Measures whether workers stop reporting once they reach the pay cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from visitledger.plans.pay.counts import capped_counts
from visitledger.settings import DEFAULTS, PayScheme, Settings


def compute_stopping_rates(counts: DataFrame, scheme: PayScheme) -> DataFrame:
    """Per arm and report count, compute how many periods reached that count and the share that stopped at it."""
    # Window partitions stay small: one row per distinct report count, regardless of the number of workers.
    descending_window = Window.partitionBy("treat").orderBy(desc("reports"))
    return (
        counts.groupBy("treat", "reports")
        .agg(count("*").alias("stopped"))
        .withColumn("reached", F.sum("stopped").over(descending_window))
        .selectExpr(
            "*",
            "stopped / reached AS stop_rate",
            f"reports >= {scheme.cap} AS cap_reached",
        )
    )


def cap_stopping_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stopping rate at each count. A peak at the cap in the bonus arms indicates bonus-driven work."""
    return compute_stopping_rates(
        capped_counts(spark, data_dir, settings), settings.pay
    )
