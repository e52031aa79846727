"""Compute payments from report counts using the trial's pay scheme or a custom rule."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from visitledger.operators.ordered import add_row_numbers
from visitledger.plans.pay.counts import capped_counts, count_payable
from visitledger.settings import DEFAULTS, PayScheme, Settings

PAYMENT_KEY = ("role", "number", "payment_due")
PAYMENT_COLUMNS = ("role", "number", "payment", "reports", "payment_due")


def arm_bonus(rates: Mapping[int, int]) -> Column:
    """Return the bonus as ``counted`` times the treatment arm's rate, or 0 for arms not in ``rates``."""
    rate = coalesce(
        *(when(col("treat") == arm, amount) for arm, amount in rates.items()), lit(0)
    )
    return col("counted") * rate


def worker_payment(scheme: PayScheme) -> Column:
    return scheme.base + arm_bonus(scheme.worker_rates)


def compute_payments(counts: DataFrame, scheme: PayScheme) -> DataFrame:
    """Compute worker and supervisor payments, with the treatment arm (``treat``) used for each.

    Each count is credited to both the worker and the supervisor, so one aggregation covers both roles. Caps apply
    per worker, not per team. A team with mixed arms uses the arm of the member with the lowest phone number.
    """
    counts_by_role = counts.selectExpr(
        "*",
        "stack(2, 'worker', payment_phone, 'supervisor', phone_ps) AS (role, number)",
    )
    totals = (
        counts_by_role.filter("number IS NOT NULL")
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("counted").alias("counted"),
            expr("min_by(treat, if(treat IS NULL, NULL, payment_phone)) AS treat"),
        )
    )
    supervisor_payment = scheme.base + arm_bonus(scheme.supervisor_rates)
    payment = when(col("role") == "worker", worker_payment(scheme)).otherwise(
        supervisor_payment
    )
    return totals.withColumn("payment", payment)


def payments(reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the amounts owed to workers and supervisors for each closed period in which they had reports."""
    return compute_payments(count_payable(reports, settings), settings.pay).select(
        *PAYMENT_COLUMNS
    )


def tiered_bonus() -> Column:
    """Return a volume-based bonus rule for arms 2 and 3: 1000 per report for the first ten, then 2500 each."""
    return expr(
        "if(treat IN (2, 3), 1000 * least(counted, 10) + 2500 * greatest(counted - 10, 0), 0)"
    )


def pay_district_offices(counts: DataFrame) -> DataFrame:
    """Compute each district office's payout as a base amount plus 500 per counted report."""
    return (
        counts.filter("chw_district IS NOT NULL")
        .groupBy(col("chw_district").alias("payee"), "payment_due")
        .agg(
            expr("10000 + 500 * sum(counted) AS payment"),
            F.sum("reports").alias("reports"),
        )
    )


def apply_bonus(counts: DataFrame, rule: Column, scheme: PayScheme) -> DataFrame:
    """Compute payments from a bonus expression over ``counts``, including the standard bonus for comparison."""
    return counts.select(
        "payment_phone",
        "payment_due",
        "counted",
        rule.cast("bigint").alias("bonus"),
        arm_bonus(scheme.worker_rates).alias("standard_bonus"),
    ).withColumn("payment", scheme.base + col("bonus"))


def apply_payout(
    counts: DataFrame, rule: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a payout rule to ``counts``, then sort and number its output by the required ``payment_due`` column.

    Ties on the due date are broken by the rule's remaining output columns.
    """
    payouts = counts.transform(rule)
    sort_columns = [
        "payment_due",
        *(name for name in payouts.columns if name != "payment_due"),
    ]
    return add_row_numbers(payouts, "line_no", order=sort_columns).orderBy("line_no")


def custom_bonus(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rule: Column | None = None,
) -> DataFrame:
    """Compute worker pay under a custom bonus rule, alongside the current bonus. Defaults to the tiered rule."""
    counts = capped_counts(spark, data_dir, settings)
    return apply_bonus(counts, tiered_bonus() if rule is None else rule, settings.pay)


def custom_payout(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rule: Callable[[DataFrame], DataFrame] = pay_district_offices,
) -> DataFrame:
    """Compute payments under a custom payout rule, sorted by due date. The default rule pays district offices."""
    return apply_payout(capped_counts(spark, data_dir, settings), rule)
