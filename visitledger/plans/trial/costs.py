"""Estimates each incentive arm's cost per visit that actually took place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from visitledger.plans.pay.counts import (
    PAY_INPUT_COLUMNS,
    assign_pay_status,
    count_payable,
)
from visitledger.plans.pay.schemes import compute_payments
from visitledger.plans.reports.enrichment import Programme
from visitledger.plans.verification.answers import clean_survey
from visitledger.plans.verification.linkage import reports_with_verdicts
from visitledger.settings import DEFAULTS, Settings

_TOTALS = ("counted", "worker_cost", "supervisor_cost", "checked", "confirmed")


def cost_per_true_visit(
    report_verdicts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each arm's total pay divided by the product of its counted reports and patient confirmation rate."""
    costs = compute_payments(
        count_payable(report_verdicts, settings), settings.pay
    ).selectExpr(
        "treat",
        "if(role = 'worker', counted, 0) AS counted",
        "if(role = 'worker', payment, 0) AS worker_cost",
        "if(role = 'supervisor', payment, 0) AS supervisor_cost",
    )
    checks = (
        assign_pay_status(report_verdicts, settings)
        .filter("status = 'payable' AND confirmed IS NOT NULL")
        .selectExpr("treat", "1 AS checked", "int(confirmed) AS confirmed")
    )
    return (
        costs.unionByName(checks, allowMissingColumns=True)
        .groupBy("treat")
        .agg(*(expr(f"coalesce(sum({column}), 0) AS {column}") for column in _TOTALS))
        .withColumn(
            "cost_per_true_visit",
            expr(
                "try_divide(worker_cost + supervisor_cost, counted * try_divide(confirmed, checked))"
            ),
        )
    )


def arm_cost_effectiveness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the incentive arms by cost per patient-confirmed visit."""
    reports = Programme(spark, data_dir).reports(patients=True, endlines=True)
    answers = clean_survey(spark, data_dir, settings)
    return cost_per_true_visit(
        reports_with_verdicts(reports, answers, *PAY_INPUT_COLUMNS), settings
    )
