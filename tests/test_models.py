"""Tests for model accuracy on held-out sample data and for data leakage."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tests.support import (
    run_reference_query,
    create_df,
    get_sample_dir,
    collect_sorted_tuples,
)
from visitledger.models.anomalies import worker_anomaly_scores
from visitledger.models.call_success import (
    call_success_model,
    get_call_attempts,
    score_call_attempts,
)
from visitledger.models.classifier import fit_probability
from visitledger.models.dropout import predict_dropout_risk, worker_dropout_risk
from visitledger.models.false_reports import false_report_risk, score_reports
from visitledger.models.forecast import district_volume_forecast, forecast_volume
from visitledger.models.form_linkage import (
    find_candidate_reports,
    learned_survey_linkage,
    link_forms,
)
from visitledger.models.segments import segment_workers, worker_segments
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme
from visitledger.plans.verification.answers import clean_survey
from visitledger.sources.tables import Tables


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def reports(spark, data_dir) -> DataFrame:
    return stage(Programme(spark, data_dir).reports(patients=True))


@pytest.fixture(autouse=True)
def every_fit_converges(caplog):
    yield
    assert not [
        record
        for record in caplog.get_records("call")
        if "not converged" in record.getMessage()
    ]


def table(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_reference_result(name: str, data_dir: str) -> pd.DataFrame:
    return run_reference_query(name, data_dir).to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive, negative = (
        scores[labels.eq(label)].to_numpy() for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def assert_columns_match(
    actual: pd.DataFrame, expected: pd.DataFrame, key_cols: list[str]
) -> None:
    sorted_frames = (
        frame.sort_values(key_cols, ignore_index=True)
        for frame in (actual[expected.columns], expected)
    )
    pd.testing.assert_frame_equal(*sorted_frames, check_dtype=False, rtol=1e-9)


@pytest.mark.parametrize("labels", [[], [True, True, None], [False]])
def test_probability_is_constant_with_fewer_than_two_classes(spark, labels):
    train_df = create_df(spark, list(enumerate(labels)), "id int, label boolean")
    [(probability,)] = collect_sorted_tuples(
        spark.range(5).select(fit_probability(train_df, "label", ["id"])).distinct()
    )
    assert 0 < probability < 1


def test_fit_logs_non_convergence_at_iteration_limit(spark, caplog):
    train_df = spark.range(99).selectExpr("id", "id % 7 < id / 20 AS label")
    fit_probability(train_df, "label", ["id", "id % 7"], most_passes=2)
    assert "has not converged" in caplog.text
    caplog.clear()


def test_forecast_and_dropout_models_use_old_history(spark):
    schema = "payment_phone string, chw_district string, report_time timestamp_ntz"
    recent = [("1", "New", datetime(2018, 11, day)) for day in range(1, 17)]
    old = [
        ("2", "Old", datetime(2018, 4, 1) + timedelta(days=day)) for day in range(30)
    ] * 50
    forecast_df = forecast_volume(
        create_df(spark, recent + old, schema), date(2018, 11, 17), 1
    )
    assert 0 < forecast_df.where("chw_district = 'Old'").first().forecast
    recent_risk_df, full_risk_df = (
        predict_dropout_risk(create_df(spark, rows, schema), date(2018, 11, 17))
        for rows in (recent, recent + old)
    )
    assert recent_risk_df.first().risk != full_risk_df.first().risk


def test_links_forms_with_changed_sender_and_misspelled_name(spark, data_dir, reports):
    # Inject synthetic errors into the held-out forms.
    is_held_out = "submitted_at >= TIMESTAMP_NTZ '2018-10-01'"
    new_phone = expr(
        "if(report_time >= '2018-09-01', '7' || sender_phone, payment_phone)"
    )
    renumbered_df = reports.withColumn("payment_phone", new_phone)
    recent_ids = [
        row[0]
        for row in collect_sorted_tuples(
            reports.where("report_time >= '2018-10-01'").select("message_id")
        )
    ]
    corrupted_df = clean_survey(spark, data_dir).withColumns(
        {
            "workerphone": expr(f"if({is_held_out}, '7' || workerphone, workerphone)"),
            "patient": expr(
                f"if({is_held_out}, overlay(patient PLACING 'Q' FROM 2), patient)"
            ),
        }
    )
    forms = table(link_forms(renumbered_df, corrupted_df, datetime(2018, 10, 1)))
    forms = forms[forms.held_out & forms.true_id.isin(recent_ids)]
    assert len(forms) >= 200 and (forms.linked_id == forms.true_id).mean() >= 0.85


def create_skewed_day_df(spark, patient_phone: str, num_rows: int = 100) -> DataFrame:
    # Synthetic same-day reports that share the sender, patient phone, code, and name prefix and suffix.
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "format_string('%032d', id) AS message_id",
        "'999000000001' AS sender_phone",
        "'999000000002' AS payment_phone",
        f"'{patient_phone}' AS patient_phone",
        "'MARIA ' || upper(left(md5(string(id)), 12)) || ' KAMARA' AS patient_name",
        "'A' AS code",
        "DATE '2018-09-20' AS service_date",
        "TIMESTAMP_NTZ '2018-09-20 12:00:00' AS report_time",
    )


def test_links_misspelled_forms_on_skewed_day(spark):
    skewed_df = create_skewed_day_df(spark, "0000000000")
    # The typos and the unknown worker phone number are synthetic.
    answers_df = skewed_df.withColumn(
        "page_id", col("message_id").cast("bigint")
    ).selectExpr(
        "page_id",
        "0 AS item_no",
        "message_id AS messageid",
        "if(page_id % 3 = 0, '999000000003', sender_phone) AS workerphone",
        "patient_phone AS patientphone",
        "overlay(patient_name PLACING 'Q' FROM 2) AS patient",
        "code",
        "service_date AS visit_date",
        "if(page_id < 50, TIMESTAMP_NTZ '2018-09-30', TIMESTAMP_NTZ '2018-10-01') AS submitted_at",
    )
    forms = table(link_forms(skewed_df, answers_df, datetime(2018, 10, 1)))
    assert (
        forms.held_out.sum() == 50 and (forms.linked_id == forms.true_id).sum() == 100
    )

    forms_with_more_candidates = table(
        link_forms(
            create_skewed_day_df(spark, "0000000000", 500),
            answers_df,
            datetime(2018, 10, 1),
        )
    )
    assert_columns_match(forms_with_more_candidates, forms, ["page_id", "item_no"])


def test_all_reports_on_skewed_day_are_candidates_regardless_of_name(
    spark, no_broadcast
):
    # Synthetic forms.
    forms_df = spark.range(2).selectExpr(
        "id AS page_id",
        "0 AS item_no",
        "'999000000003' AS sender_phone",
        "'none' AS patient_phone",
        "if(id = 0, NULL, 'UNKNOWN') AS patient_name",
        "'A' AS code",
        "DATE '2018-09-21' AS service_date",
        "TIMESTAMP_NTZ '2018-09-30' AS submitted_at",
    )
    candidates_df = find_candidate_reports(
        create_skewed_day_df(spark, "none"), forms_df
    )
    assert collect_sorted_tuples(candidates_df.groupBy("page_id").count()) == [
        (0, 100),
        (1, 100),
    ]


def test_skewed_day_pairs_are_scored_without_materialization(
    spark, no_broadcast, written
):
    skewed_df = create_skewed_day_df(spark, "none", 200)
    # Synthetic forms, one per report.
    answers_df = skewed_df.selectExpr(
        "bigint(message_id) AS page_id",
        "0 AS item_no",
        "message_id AS messageid",
        "sender_phone AS workerphone",
        "patient_phone AS patientphone",
        "patient_name AS patient",
        "code",
        "service_date AS visit_date",
        "TIMESTAMP_NTZ '2018-09-30' AS submitted_at",
    )
    assert (
        link_forms(skewed_df, answers_df, datetime(2018, 10, 1))
        .where("linked_id = true_id")
        .count()
        == 200
    )
    assert sum(write.rows for write in written) < 200 * 200 / 2


def test_false_report_risk(spark, data_dir, reports):
    scored = table(false_report_risk(spark, data_dir))
    assert_columns_match(
        scored, get_reference_result("denials_to_predict", data_dir), ["message_id"]
    )
    assert (
        scored.risk.between(0, 1).all() and roc_auc(scored.denied, scored.risk) >= 0.65
    )

    is_scored = (
        col("messageid")
        .isin(scored.message_id[scored.denied.notna()].tolist())
        .eqNullSafe(True)
    )
    flipped_df = clean_survey(spark, data_dir).withColumn(
        "provided_care", col("provided_care") != is_scored
    )
    scoring_filter = expr("report_time >= TIMESTAMP_NTZ '2018-09-01'")
    rescored = table(
        score_reports(reports, flipped_df, datetime(2018, 9, 1), scoring_filter)
    )
    assert rescored.denied.sum() > scored.denied.sum()
    assert_columns_match(rescored, scored[["message_id", "risk"]], ["message_id"])


def test_call_success(spark, data_dir):
    key_cols = ["message_id", "event_time"]
    scored = table(call_success_model(spark, data_dir))
    assert_columns_match(
        scored, get_reference_result("dials_to_predict", data_dir), key_cols
    )
    assert (
        scored.chance.between(0, 1).all()
        and roc_auc(scored.answered, scored.chance) >= 0.65
    )

    cutoff = scored.event_time.sort_values().iloc[len(scored) // 2]
    attempts_df = get_call_attempts(Tables(spark, data_dir).read("call_events"))
    flipped_df = attempts_df.withColumn(
        "answered", expr(f"answered <> (event_time >= TIMESTAMP_NTZ '{cutoff}')")
    )
    rescored = table(score_call_attempts(flipped_df, datetime(2018, 9, 1)))
    unaffected = rescored[rescored.event_time.between("2018-09-01", cutoff)]
    assert_columns_match(
        unaffected, scored[scored.event_time <= cutoff][[*key_cols, "chance"]], key_cols
    )


def test_dropout_risk(spark, data_dir, reports):
    scored = table(worker_dropout_risk(spark, data_dir))
    assert_columns_match(
        scored, get_reference_result("dropouts_to_predict", data_dir), ["payment_phone"]
    )
    assert (
        scored.risk.between(0, 1).all() and roc_auc(scored.dropped, scored.risk) >= 0.62
    )

    history_df = reports.where(
        "NOT training AND report_time < TIMESTAMP_NTZ '2018-10-01'"
    )
    scored_from_history = table(predict_dropout_risk(history_df, date(2018, 10, 1)))
    assert_columns_match(
        scored_from_history, scored[["payment_phone", "risk"]], ["payment_phone"]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, reports):
    key_cols = ["chw_district", "report_day"]
    forecasts = table(district_volume_forecast(spark, data_dir))
    assert_columns_match(
        forecasts, get_reference_result("volumes_to_predict", data_dir), key_cols
    )
    assert (forecasts.forecast >= 0).all()
    assert (forecasts.forecast - forecasts.actual).abs().sum() < (
        forecasts.baseline - forecasts.actual
    ).abs().sum()

    history_df = reports.where(
        "NOT training AND report_time < TIMESTAMP_NTZ '2018-11-17'"
    )
    assert_columns_match(
        table(forecast_volume(history_df, date(2018, 11, 17), 14)),
        forecasts[[*key_cols, "forecast"]],
        key_cols,
    )


def test_learned_linkage_meets_rule_based_baseline_without_id_leakage(
    spark, data_dir, reports
):
    key_cols = ["page_id", "item_no"]
    forms = table(learned_survey_linkage(spark, data_dir))
    assert_columns_match(
        forms, get_reference_result("forms_to_link", data_dir), key_cols
    )
    assert forms.confidence.isna().equals(forms.linked_id.isna())
    held_out = forms[forms.held_out].merge(
        get_reference_result("nearest_encounters", data_dir), how="left"
    )
    model_accuracy, rule_accuracy = (
        (held_out[id_col] == held_out.true_id).mean()
        for id_col in ("linked_id", "message_id")
    )
    assert len(held_out) >= 200 and model_accuracy >= max(rule_accuracy, 0.95)

    masked_ids = expr("if(submitted_at >= TIMESTAMP_NTZ '2018-10-01', NULL, messageid)")
    relinked_df = link_forms(
        reports,
        clean_survey(spark, data_dir).withColumn("messageid", masked_ids),
        datetime.max,
    )
    assert_columns_match(table(relinked_df), forms[[*key_cols, "linked_id"]], key_cols)


def test_segment_inertia_is_close_to_best_of_kmeans_restarts(spark, data_dir):
    workers = table(worker_segments(spark, data_dir))
    assert_columns_match(
        workers, get_reference_result("reporting_habits", data_dir), ["payment_phone"]
    )
    sizes = workers.segment.value_counts().sort_index()
    assert list(sizes.index) == [1, 2, 3, 4] and sizes.is_monotonic_decreasing

    points = np.column_stack(
        [
            np.log(workers[["messages", "active_days"]]),
            workers[["night_share", "mean_lag_days"]],
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            np.sum(labels == label) * points[labels == label].var(axis=0).sum()
            for label in set(labels)
        )

    def run_kmeans(seed: int) -> np.ndarray:
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(30):
            labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return labels

    assert compute_inertia(workers.segment.to_numpy()) <= 1.15 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(200)
    )


@pytest.mark.parametrize(
    ("messages", "segments"),
    [
        ([], []),
        ([5, 5], [1, 1]),
        ([9, 5, 5, 1], [2, 1, 1, 3]),
        ([1] * 40 + [2, 900, 901], [1] * 40 + [2, 3, 4]),
    ],
)
def test_segment_count_drops_only_with_too_few_distinct_feature_vectors(
    spark, messages, segments
):
    schema = "payment_phone string, messages bigint, active_days bigint, night_share double, mean_lag_days double"
    features_df = create_df(
        spark,
        [
            (f"{i:02}", message_count, 3, 0.1, 0.7)
            for i, message_count in enumerate(messages)
        ],
        schema,
    )
    assert [
        row[-1]
        for row in collect_sorted_tuples(segment_workers(features_df, 4, seed=1))
    ] == segments


def test_seeded_segments_are_independent_of_partitioning(spark):
    features_df = spark.range(300).selectExpr(
        "string(id) AS payment_phone",
        "id % 17 + 1 AS messages",
        "id % 13 + 1 AS active_days",
        "id % 11 / 11 AS night_share",
        "id % 7 / 2 AS mean_lag_days",
    )
    assert collect_sorted_tuples(
        segment_workers(features_df, 4, seed=1)
    ) == collect_sorted_tuples(segment_workers(features_df.repartition(3), 4, seed=1))


def test_anomaly_scores_identify_workers_with_denied_visits(spark, data_dir):
    workers = table(worker_anomaly_scores(spark, data_dir))
    assert len(workers) == len(get_reference_result("reporting_habits", data_dir))
    for _, district in workers.sort_values("district_rank").groupby(
        "chw_district", dropna=False
    ):
        assert list(district.district_rank) == list(range(1, len(district) + 1))
        assert district.anomaly_score.is_monotonic_decreasing
    labeled_workers = workers.merge(
        get_reference_result("worker_verification_rates", data_dir)
    )
    assert roc_auc(labeled_workers.suspect, labeled_workers.anomaly_score) >= 0.8
