"""Payroll totals, statements and what-if comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, trunc

from visitledger.operators.graphs import resolve_chains
from visitledger.plans.pay.counts import capped_counts
from visitledger.plans.pay.schemes import PAYMENT_KEY, payments, worker_payment
from visitledger.plans.reports.enrichment import Programme
from visitledger.plans.workers.sheets import Sheets
from visitledger.settings import DEFAULTS, PayScheme, Settings


def roll_up_costs(counts: DataFrame, scheme: PayScheme) -> DataFrame:
    """Roll up worker pay by district, arm and month. ``grain`` identifies each row's aggregation level."""
    grain = "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'arm' WHEN 3 THEN 'district' ELSE 'total' END"
    totals = (
        counts.withColumns(
            {
                "due_month": trunc("payment_due", "month"),
                "payment": worker_payment(scheme),
            }
        )
        .rollup("chw_district", "treat", "due_month")
        .agg(
            expr(grain).alias("grain"),
            count_distinct("payment_phone").alias("workers"),
            count("*").alias("payments"),
            F.sum("reports").alias("reports"),
            expr("sum(reports - counted) AS over_cap"),
            F.sum("payment").alias("cost"),
        )
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def build_monthly_statements(payroll: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Aggregate worker and supervisor pay by phone number and month, with a running total.

    The roster lists supervisors by the number they had at the time, so those are remapped through the crosswalk.
    """
    # Neither the join nor the window is skewed: one payment per number, role and due date; one row per payee and month.
    with_new_numbers = payroll.join(
        crosswalk, expr("role = 'supervisor' AND number = old_number"), "left"
    )
    payee_window = Window.partitionBy("payee").orderBy("due_month")
    return (
        with_new_numbers.groupBy(
            coalesce("new_payment_number", "number").alias("payee"),
            trunc("payment_due", "month").alias("due_month"),
        )
        .agg(
            expr("sum(if(role = 'worker', payment, 0)) AS worker_pay"),
            expr("sum(if(role = 'supervisor', payment, 0)) AS supervisor_pay"),
            F.sum("payment").alias("total_pay"),
        )
        .withColumn("paid_to_date", F.sum("total_pay").over(payee_window))
    )


def compare_payrolls(
    before: DataFrame, after: DataFrame, aliases: tuple[str, str]
) -> DataFrame:
    """Return payments that differ between two payrolls, with amounts named by ``aliases``. Missing ones count as 0."""
    combined = before.selectExpr(
        *PAYMENT_KEY, "payment AS before", "0L AS after"
    ).unionByName(after.selectExpr(*PAYMENT_KEY, "0L AS before", "payment AS after"))
    return (
        combined.groupBy(*PAYMENT_KEY)
        .agg(F.sum("before").alias(aliases[0]), F.sum("after").alias(aliases[1]))
        .withColumn("difference", col(aliases[1]) - col(aliases[0]))
        .filter("difference <> 0")
    )


def payroll_cost_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize worker costs and unpaid reports over the cap by district, arm and month."""
    return roll_up_costs(capped_counts(spark, data_dir, settings), settings.pay)


def payee_statements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one monthly statement per phone number, so a promoted worker sees pay for both roles together."""
    programme = Programme(spark, data_dir)
    return build_monthly_statements(
        payments(programme.pay_reports(), settings), programme.sheets.crosswalk
    )


def payroll_snapshot_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find payments that change because the latest and previous sheet snapshots attribute reports differently."""
    programme = Programme(spark, data_dir)
    previous_reports = programme.reports(
        endlines=True, sheets=Sheets(programme.tables, age=1)
    )
    return compare_payrolls(
        payments(previous_reports, settings),
        payments(programme.pay_reports(), settings),
        ("old_payment", "new_payment"),
    )


def payroll_chain_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find payments that are missing or misdirected because workers changed their number more than once."""
    programme = Programme(spark, data_dir)
    resolved_chains = resolve_chains(programme.sheets.crosswalk)
    resolved_crosswalk = resolved_chains.selectExpr(
        "node AS old_number", "final AS new_payment_number"
    )
    corrected_reports = programme.reports(
        endlines=True, sheets=Sheets(programme.tables, crosswalk=resolved_crosswalk)
    )
    return compare_payrolls(
        payments(programme.pay_reports(), settings),
        payments(corrected_reports, settings),
        ("payment", "corrected_payment"),
    )
