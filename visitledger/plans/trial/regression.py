"""Estimates each arm's effect on counted reports, with district fixed effects and team-clustered standard errors.

Demeaning by district leaves only the three arm indicators as regressors (Frisch-Waugh-Lovell), regardless of
the number of districts. Spark aggregates their moments, and only 3 by 3 matrices are solved on the driver.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from visitledger.operators.joins import lookup_join
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme
from visitledger.plans.trial.panel import read_panel
from visitledger.settings import DEFAULTS, Settings

CONTROL_ARM = 0
ARMS = (0, 1, 2, 3)

_RESULT_SCHEMA = (
    "treat int, effect double, std_error double, observations bigint, clusters bigint"
)


def _build_demeaned_cells(panel: DataFrame) -> DataFrame:
    """Return row count ``n`` and district-demeaned mean ``y`` and indicators ``x<arm>`` per team, district and arm."""
    cells = stage(
        panel.filter(col("treat").isin(*ARMS))
        .dropna(subset=["chw_district", "phone_ps"])
        .groupBy("phone_ps", "chw_district", "treat")
        .agg(count("*").alias("n"), F.sum("counted").alias("counted"))
    )
    district_means = cells.groupBy("chw_district").agg(
        expr("sum(counted) / sum(n) AS mean"),
        *(expr(f"sum(if(treat = {arm}, n, 0)) / sum(n) AS share{arm}") for arm in ARMS),
    )
    return lookup_join(cells, district_means, ["chw_district"], "inner").selectExpr(
        "phone_ps",
        "treat",
        "n",
        "counted / n - mean AS y",
        *(f"int(treat = {arm}) - share{arm} AS x{arm}" for arm in ARMS),
    )


def _sum_terms(df: DataFrame, terms: list[str]) -> np.ndarray:
    return np.array(
        df.selectExpr(*(f"coalesce(sum({term}), 0)" for term in terms)).first(),
        dtype=float,
    )


def _find_arms_connected_to_control(gram: np.ndarray) -> set[int]:
    """Return the arms connected to the control arm through shared districts, directly or transitively."""
    connected = {CONTROL_ARM}
    for _ in ARMS:
        connected |= {
            other for arm in connected for other in ARMS if gram[arm, other] != 0
        }
    return connected


def _compute_moments(cells: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Gram matrix X'X, the vector X'y and the observation counts, all indexed by arm."""
    # Multiplied by a demeaned column, a raw indicator gives the same sum as a demeaned one, but exactly zero
    # when two arms share no district. The collinearity check therefore needs no tolerance.
    columns = [*(f"x{arm}" for arm in ARMS), "y", "1"]
    sums = _sum_terms(
        cells,
        [
            f"if(treat = {arm}, n * {column}, 0)"
            for column, arm in product(columns, ARMS)
        ],
    )
    *gram, xty, arm_sizes = sums.reshape(len(columns), len(ARMS))
    return np.array(gram), xty, arm_sizes


def _compute_clustered_errors(
    cells: DataFrame, arms: list[int], gram_inv: np.ndarray, effects: np.ndarray
) -> tuple[int, list]:
    """Return the team count and each effect's sandwich standard error (root sum of squared team influences)."""

    def build_linear_combination(weights: np.ndarray) -> str:
        return " + ".join(
            f"{weight:.17e}D * x{arm}" for arm, weight in zip(arms, weights)
        )

    residual = f"n * (y - ({build_linear_combination(effects)}))"
    influences = [
        expr(
            f"sum({residual} * ({build_linear_combination(weights)})) AS influence{arm}"
        )
        for arm, weights in zip(arms, gram_inv)
    ]
    teams = cells.groupBy("phone_ps").agg(lit(1).alias("team"), *influences)
    num_clusters, *variances = _sum_terms(
        teams, ["team", *(f"pow(influence{arm}, 2)" for arm in arms)]
    )
    return int(num_clusters), np.sqrt(variances).tolist()


def estimate_arm_effects(panel: DataFrame) -> DataFrame:
    """Estimate the effect of each non-control arm. Effects are null if arms and districts are collinear."""
    cells = _build_demeaned_cells(panel)
    gram, xty, arm_sizes = _compute_moments(cells)
    arms = [arm for arm in ARMS if arm != CONTROL_ARM and arm_sizes[arm] > 0]

    gram_inv = np.linalg.pinv(gram[np.ix_(arms, arms)])
    effects = gram_inv @ xty[arms]
    num_clusters, std_errors = _compute_clustered_errors(cells, arms, gram_inv, effects)

    is_identified = set(arms) <= _find_arms_connected_to_control(gram)
    estimates = (
        zip(effects.tolist(), std_errors)
        if is_identified
        else [(None, None)] * len(arms)
    )
    rows = [
        (arm, *estimate, int(arm_sizes.sum()), num_clusters)
        for arm, estimate in zip(arms, estimates)
    ]
    return panel.sparkSession.createDataFrame(rows, _RESULT_SCHEMA)


def arm_effect_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each incentive arm's effect on counted reports relative to the no-bonus control arm."""
    return estimate_arm_effects(read_panel(Programme(spark, data_dir), settings))
