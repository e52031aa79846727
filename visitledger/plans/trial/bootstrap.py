"""A cluster bootstrap of each arm's mean output. Arms were assigned to teams, so whole teams are resampled.

Teams with equal totals are interchangeable in a resample, so each arm is first reduced to a histogram of team
totals, which is hash-partitioned into shards. A resample is a two-stage multinomial draw: all tasks derive
the same allocation of draws to shards from the seed, and each then samples within its own shard. This is
equivalent to sampling with replacement, but the cost scales with the histogram size, not the number of teams.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod

from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme
from visitledger.plans.trial.panel import read_panel
from visitledger.settings import DEFAULTS, Settings

_NUM_SHARDS = 16


def _resample_means(histogram: DataFrame, seed: int, num_resamples: int) -> DataFrame:
    """Return the ``mean`` for each arm and resample."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def resample_shard(
        key: tuple, bins: pd.DataFrame, shards: pd.DataFrame
    ) -> pd.DataFrame:
        arm, shard = map(int, key)
        arm_seed = [seed % 2**64, arm % 2**32]
        sizes = np.zeros(_NUM_SHARDS, dtype=np.int64)
        sizes[shards["shard"]] = shards["teams"]
        shard_draws = np.random.default_rng(arm_seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), num_resamples
        )

        rng = np.random.default_rng([*arm_seed, shard + 1])
        draws_left = shard_draws[:, shard]
        teams_left = sizes[shard]
        periods, counted = np.zeros((2, num_resamples), dtype=np.int64)
        for bin_row in bins.sort_values(["periods", "counted"]).itertuples():
            bin_draws = rng.binomial(draws_left, bin_row.teams / teams_left)
            draws_left = draws_left - bin_draws
            teams_left = teams_left - bin_row.teams
            periods += bin_draws * bin_row.periods
            counted += bin_draws * bin_row.counted
        return pd.DataFrame(
            {
                "treat": arm,
                "resample": range(num_resamples),
                "periods": periods,
                "counted": counted,
            }
        )

    shard_sizes = (
        histogram.groupBy("treat", "shard")
        .agg(F.sum("teams").alias("teams"))
        .selectExpr(
            "treat AS arm",
            f"explode(sequence(0, {_NUM_SHARDS - 1})) AS recipient",
            "shard",
            "teams",
        )
    )
    return (
        histogram.groupBy("treat", "shard")
        .cogroup(shard_sizes.groupBy("arm", "recipient"))
        .applyInPandas(
            resample_shard, "treat int, resample int, periods bigint, counted bigint"
        )
        .groupBy("treat", "resample")
        .agg(expr("sum(counted) / sum(periods) AS mean"))
    )


def bootstrap_intervals(
    panel: DataFrame, seed: int, num_resamples: int = 5_000
) -> DataFrame:
    """Compute each arm's mean of ``counted`` per period, with a 95% percentile interval."""
    histogram = stage(
        panel.dropna(subset=["treat", "phone_ps"])
        .groupBy("treat", "phone_ps")
        .agg(count("*").alias("periods"), F.sum("counted").alias("counted"))
        .groupBy("treat", "periods", "counted")
        .agg(count("*").alias("teams"))
        .withColumn("shard", pmod(F.hash("periods", "counted"), lit(_NUM_SHARDS)))
    )
    arm_stats = histogram.groupBy("treat").agg(
        F.sum("teams").alias("teams"),
        expr("sum(teams * periods) AS periods"),
        expr("sum(teams * counted) / sum(teams * periods) AS mean_counted"),
    )
    bounds = (
        _resample_means(histogram, seed, num_resamples)
        .groupBy("treat")
        .agg(
            expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY mean) AS low_bound"),
            expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY mean) AS high_bound"),
        )
    )
    return arm_stats.join(bounds, "treat")


def arm_bootstrap_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a 95% confidence interval for each arm's mean output, accounting for clustering by team."""
    return bootstrap_intervals(
        read_panel(Programme(spark, data_dir), settings), settings.draw_seed
    )
