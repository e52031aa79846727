"""Rank workers by how far their reporting behaviour deviates from their district's, without using survey data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from visitledger.models.habits import (
    CODE_TRAITS,
    summarize_phone_usage,
    get_timestamped_field_reports,
    compute_worker_traits,
)
from visitledger.operators.joins import lookup_join
from visitledger.operators.ordered import add_row_numbers
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme, with_patient_keys

_FEATURE_GROUPS = {
    "timing_score": ("night", "sunday", "rushed"),
    "code_score": tuple(CODE_TRAITS),
    "patient_score": ("crowded_phone", "shared_phone", "no_phone"),
}
_FEATURES = tuple(feature for group in _FEATURE_GROUPS.values() for feature in group)

# Added to every variance to keep z-scores bounded when no other worker in a small district shows a feature.
_MIN_VARIANCE = 0.02**2


def _root_mean_square_sql(columns: tuple[str, ...]) -> str:
    return f"round(sqrt(({' + '.join(f'pow({column}, 2)' for column in columns)}) / {len(columns)}), 6)"


def score_anomalies(traits: DataFrame) -> DataFrame:
    """Return each worker's anomaly scores in standard deviations, district rank and most anomalous feature.

    Each feature's z-score uses the variance among the district's workers plus a sampling variance based on the
    worker's message count. This keeps workers with few messages from becoming outliers by chance.
    """
    district_stats = traits.groupBy("chw_district").agg(
        *(
            expr(
                f"struct(avg({name}) AS mean, var_pop({name}) AS variance) AS usual_{name}"
            )
            for name in _FEATURES
        )
    )
    z_scores = lookup_join(
        traits, district_stats, ["chw_district"], nulls_match=True
    ).selectExpr(
        "payment_phone",
        "chw_district",
        "messages",
        *(
            f"({name} - usual_{name}.mean) / sqrt(usual_{name}.variance + {_MIN_VARIANCE}D + 0.25D / messages)"
            f" AS {name}"
            for name in _FEATURES
        ),
    )
    z_score_structs = ", ".join(
        f"struct(round(abs({name}), 6) AS size, '{name}' AS name)" for name in _FEATURES
    )
    scores = z_scores.selectExpr(
        "payment_phone",
        "chw_district",
        "messages",
        *(
            f"{_root_mean_square_sql(group)} AS {score_col}"
            for score_col, group in _FEATURE_GROUPS.items()
        ),
        f"{_root_mean_square_sql(tuple(_FEATURE_GROUPS))} AS anomaly_score",
        f"greatest({z_score_structs}).name AS oddest_trait",
    )
    return add_row_numbers(
        scores,
        "district_rank",
        group=["chw_district"],
        order=[desc("anomaly_score"), "payment_phone"],
    )


def worker_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank workers by how unusual their timing, service codes or patients are for their district."""
    keyed_reports = with_patient_keys(
        get_timestamped_field_reports(Programme(spark, data_dir), patients=True)
    )
    reports = stage(
        keyed_reports.select(
            "payment_phone",
            "chw_district",
            "report_time",
            "code",
            "phone_key",
            "name_key",
        )
    )
    return score_anomalies(
        stage(compute_worker_traits(reports, summarize_phone_usage(reports)))
    )
