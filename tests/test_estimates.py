"""Compare sketch estimates with exact results, including inputs large enough to force approximation."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_query,
    collect_dicts,
    get_sample_dir,
    collect_sorted_tuples,
)
from visitledger.plans.reach.estimates import (
    approx_patient_reach,
    approx_reporting_lag,
    approx_rolling_reach,
    daily_sketches,
    estimate_rolling_reach,
)
from visitledger.sql_definitions import definition_sql


def test_patient_reach_is_exact_for_small_groups(spark, awkward_dir):
    assert_same_rows(
        approx_patient_reach(spark, awkward_dir),
        run_reference_query("exact_patient_reach", awkward_dir),
    )


def test_rolling_reach_is_exact_for_small_windows(spark, awkward_dir):
    assert_same_rows(
        approx_rolling_reach(spark, awkward_dir),
        run_reference_query("exact_rolling_reach", awkward_dir),
    )


def test_large_window_sketches_are_accurate_bounded_in_size_and_ignore_duplicates(
    spark,
):
    messages_df = spark.range(200_000).selectExpr(
        "TIMESTAMP_NTZ '2018-06-01' + make_dt_interval(int(id DIV 100000)) AS report_date",
        "string(id % 150000) AS sender_phone_number",
        "string(NULL) AS patient_phone_number",
    )
    sketches_df = daily_sketches(messages_df)
    estimates = [
        row[2:] for row in collect_sorted_tuples(estimate_rolling_reach(sketches_df))
    ]
    assert estimates == [
        (pytest.approx(100_000, rel=0.03), 0),
        (pytest.approx(150_000, rel=0.03), 0),
    ]
    assert all(len(row["senders"]) < 140_000 for row in collect_dicts(sketches_df))
    sketches_with_duplicates_df = daily_sketches(
        messages_df.union(messages_df).repartition(3)
    )
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            estimate_rolling_reach(sketches_with_duplicates_df)
        )
    ] == estimates


def test_lag_quantiles_are_within_rank_error_tolerance(spark):
    data_dir = get_sample_dir("sf0.1")
    statement = f"""SELECT chw_district, list(date_diff('microsecond', service_date, report_time) / 3600e6)
                    FROM ({definition_sql("attributed_messages")})
                    WHERE NOT training AND outcome = 'ok' AND report_time IS NOT NULL GROUP BY 1"""
    lags_by_district = {
        district: np.array(hours)
        for district, hours in connect_duckdb(data_dir).sql(statement).fetchall()
    }
    rows = collect_dicts(approx_reporting_lag(spark, data_dir))
    assert {row["chw_district"] for row in rows} == lags_by_district.keys()
    for row in rows:
        hours = lags_by_district[row["chw_district"]]
        assert (row["reports"], row["late"]) == (len(hours), np.sum(hours > 1008))
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_hours"]
            assert np.isclose(hours, estimate, rtol=1e-12).any()
            assert (
                np.mean(hours < estimate - 1e-9) - 0.005
                <= percentile / 100
                <= np.mean(hours < estimate + 1e-9) + 0.005
            )
