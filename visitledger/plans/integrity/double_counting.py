"""Detection of double-counted visits and of reports submitted by multiple senders but credited to only one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from visitledger.functions.columns import struct_field_paths, sortable_struct
from visitledger.operators.joins import lookup_join
from visitledger.operators.staging import stage
from visitledger.plans.pay.accounts import compare_payrolls
from visitledger.plans.pay.counts import PAY_INPUT_COLUMNS, assign_pay_status
from visitledger.plans.pay.schemes import payments
from visitledger.plans.reports.enrichment import (
    Programme,
    build_sender_lookup,
    with_patient_keys,
)
from visitledger.settings import DEFAULTS, Settings

_VISIT_KEY = ["phone_key", "name_key", "code", "service_date"]


def find_duplicate_visits(reports: DataFrame) -> DataFrame:
    """Find visits with multiple reports after normalizing patient names and phone numbers."""
    return (
        with_patient_keys(reports)
        .dropna(subset=_VISIT_KEY)
        .groupBy(*_VISIT_KEY)
        .agg(
            count("*").alias("messages"),
            count_distinct("payment_phone").alias("workers"),
            F.min(sortable_struct(["report_time"], ["message_id"]))["message_id"].alias(
                "first_message_id"
            ),
        )
        .filter("messages > 1")
    )


def deduplicate_visits(reports: DataFrame) -> DataFrame:
    """Keep the earliest report per visit. Reports with an incomplete visit key are all retained."""
    keyed_reports = with_patient_keys(reports)
    fallback_key = when(
        expr(" OR ".join(f"{key} IS NULL" for key in _VISIT_KEY)), col("message_id")
    )
    payload_columns = [name for name in PAY_INPUT_COLUMNS if name != "report_time"]
    return (
        keyed_reports.groupBy(*_VISIT_KEY, fallback_key)
        .agg(
            F.min(
                sortable_struct(["report_time", "message_id"], payload_columns)
            ).alias("first")
        )
        .select(struct_field_paths("first", PAY_INPUT_COLUMNS))
    )


def count_lost_credit(submissions: DataFrame, senders: DataFrame) -> DataFrame:
    """For each pair of phones, count reports submitted by both but credited only to the first sender."""
    claims = stage(
        lookup_join(submissions, senders, ["sender_phone"]).selectExpr(
            "message_id",
            "report_time",
            "sender_phone",
            "coalesce(payment_phone, sender_phone) AS phone",
            "phone_ps",
        )
    )
    claim_struct = sortable_struct(
        ["report_time", "sender_phone"], ["phone", "phone_ps"]
    )
    shared_reports = (
        claims.groupBy("message_id")
        .agg(
            F.min(claim_struct).alias("first"),
            expr("min(phone) <> max(phone) AS contested"),
        )
        .filter("contested")
        .selectExpr(
            "message_id",
            "first.phone AS credited_phone",
            "first.phone_ps AS credited_team",
        )
    )
    return (
        lookup_join(claims, shared_reports, ["message_id"], "inner")
        .filter("phone <> credited_phone")
        .groupBy("credited_phone", col("phone").alias("losing_phone"))
        .agg(
            count_distinct("message_id").alias("shared_reports"),
            expr("bool_or((phone_ps = credited_team) IS TRUE) AS same_team"),
        )
    )


def near_duplicate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits counted more than once because a differently written date, name or phone produced a new id."""
    return find_duplicate_visits(
        Programme(spark, data_dir).field_reports(patients=True)
    )


def duplicate_visit_overpayments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return payments that would decrease if each visit were paid only for its earliest payable report."""
    statuses = assign_pay_status(
        Programme(spark, data_dir).reports(patients=True, endlines=True), settings
    )
    payable_reports = stage(
        statuses.filter("status = 'payable'").select(
            "message_id", "patient_phone", "patient_name", "code", *PAY_INPUT_COLUMNS
        )
    )
    return compare_payrolls(
        payments(payable_reports, settings),
        payments(deduplicate_visits(payable_reports), settings),
        ("payment", "corrected_payment"),
    )


def shared_report_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sender pairs where one loses credit to the other because both submitted the same report."""
    programme = Programme(spark, data_dir)
    senders = build_sender_lookup(programme.sheets.workers, programme.sheets.crosswalk)
    return count_lost_credit(programme.submissions, senders)
