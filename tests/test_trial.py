from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    run_reference_query,
    create_df,
    get_sample_dir,
    collect_sorted_tuples,
)
from visitledger.plans.trial.bootstrap import (
    arm_bootstrap_intervals,
    bootstrap_intervals,
)
from visitledger.plans.trial.regression import (
    arm_effect_regression,
    estimate_arm_effects,
)

PANEL_SCHEMA = "treat int, phone_ps string, chw_district string, counted bigint"


@pytest.fixture(scope="module")
def panel() -> pd.DataFrame:
    return run_reference_query(
        "worker_period_panel", get_sample_dir("sf0.01")
    ).to_pandas()


def assert_within_quantiles(low: float, high: float, means: np.ndarray) -> None:
    bounds = np.quantile(means, [0.01, 0.04, 0.96, 0.99], method="inverted_cdf")
    assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_regression_matches_dense_ols_with_dummy_variables(spark, panel):
    rows = panel[panel.treat.between(0, 3)].dropna(subset=["chw_district", "phone_ps"])
    design = (
        np.column_stack(
            [
                *(rows.treat == arm for arm in (1, 2, 3)),
                pd.get_dummies(rows.chw_district),
            ]
        )
        * 1.0
    )
    xtx_inv = np.linalg.inv(design.T @ design)
    coefficients = xtx_inv @ design.T @ rows.counted.to_numpy()
    residuals = rows.counted.to_numpy() - design @ coefficients
    cluster_scores = (
        pd.DataFrame(design * residuals[:, None])
        .groupby(rows.phone_ps.to_numpy())
        .sum()
        .to_numpy()
    )
    std_errors = np.sqrt(
        np.diag(xtx_inv @ cluster_scores.T @ cluster_scores @ xtx_inv)[:3]
    )

    expected = [
        (arm + 1, coefficients[arm], std_errors[arm], len(rows), len(cluster_scores))
        for arm in range(3)
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(arm_effect_regression(spark, get_sample_dir("sf0.01"))),
        expected,
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    ("cells", "effects"),
    [
        (
            [(0, "a", 1), (1, "a", 4), (1, "b", 10), (3, "b", 15)],
            {1: pytest.approx(3), 3: pytest.approx(8)},
        ),
        (
            [(0, "a", 1), (1, "a", 4), (2, "b", 10), (3, "b", 15)],
            {1: None, 2: None, 3: None},
        ),
        ([(1, "a", 4), (2, "a", 10)], {1: None, 2: None}),
        ([(0, "a", 1), (7, "a", 4), (1, None, 4)], {}),
    ],
    ids=[
        "tied through another arm",
        "cut off from the control",
        "no control",
        "only the control",
    ],
)
def test_effects_are_identifiable_only_when_arms_are_connected_to_control(
    spark, cells, effects
):
    df = create_df(
        spark,
        [(arm, "team", district, counted) for arm, district, counted in cells],
        PANEL_SCHEMA,
    )
    assert (
        dict(collect_sorted_tuples(estimate_arm_effects(df).select("treat", "effect")))
        == effects
    )


def test_bootstrap_matches_exhaustive_resampling(spark):
    teams = [[0, 3], [30], [7, 8, 9], [1, 2], [0, 0, 25, 2], [12]]
    rows = [
        (1, str(team), None, counted)
        for team, periods in enumerate(teams)
        for counted in periods
    ]
    rows += [
        (-2, "alone", None, 4),
        (-2, "alone", None, 5),
        (None, "x", None, 1),
        (1, None, None, 99),
    ]
    single_team, multi_team = result = collect_sorted_tuples(
        bootstrap_intervals(create_df(spark, rows, PANEL_SCHEMA), seed=1)
    )

    resamples = np.array(list(product(range(len(teams)), repeat=len(teams))))
    totals, sizes = (
        np.array(list(map(agg_func, teams)))[resamples].sum(axis=1)
        for agg_func in (sum, len)
    )
    assert single_team == (-2, 1, 2, 4.5, 4.5, 4.5)
    assert multi_team[:4] == (1, 6, 13, pytest.approx(99 / 13))
    assert_within_quantiles(*multi_team[4:], totals / sizes)
    assert (
        collect_sorted_tuples(
            bootstrap_intervals(
                create_df(spark, rows[::-1], PANEL_SCHEMA).repartition(3), seed=1
            )
        )
        == result
    )


def test_bootstrap_matches_numpy_reference_on_sample_data(spark, panel):
    rng = np.random.default_rng(0)
    for arm, *_, low, high in collect_sorted_tuples(
        arm_bootstrap_intervals(spark, get_sample_dir("sf0.01"))
    ):
        teams = (
            panel[panel.treat == arm]
            .groupby("phone_ps")
            .counted.agg(["sum", "size"])
            .to_numpy()
        )
        totals, sizes = (
            teams[rng.integers(len(teams), size=(50_000, len(teams)))].sum(axis=1).T
        )
        assert_within_quantiles(low, high, totals / sizes)
