"""Detect patient phone numbers reused across patients or workers, and the workers they connect.

Workers and phones form a bipartite graph. It is never projected onto worker pairs, since a single phone
shared by many workers would produce a quadratic number of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit

from visitledger.functions.identity import phone_key
from visitledger.operators.graphs import connected_components
from visitledger.operators.joins import LookupJoin, lookup_join
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme, with_patient_keys
from visitledger.plans.verification.answers import clean_survey
from visitledger.plans.verification.linkage import reports_with_verdicts
from visitledger.settings import DEFAULTS, Settings

# Stage the scores every N iterations to truncate their lineage.
_STAGING_INTERVAL = 2


def find_overused_phones(
    reports: DataFrame, worker_numbers: DataFrame, min_patients: int = 5
) -> DataFrame:
    """Return patient phones with at least ``min_patients`` patients or listed in single-column ``worker_numbers``."""
    worker_phones = (
        worker_numbers.select(phone_key(worker_numbers[0]).alias("phone_key"))
        .dropna()
        .distinct()
    )
    return (
        with_patient_keys(reports)
        .filter("phone_key IS NOT NULL")
        .groupBy("phone_key")
        .agg(
            count("*").alias("messages"),
            count_distinct("name_key").alias("patients"),
            count_distinct("payment_phone").alias("workers"),
        )
        .join(worker_phones.withColumn("worker_owned", lit(True)), "phone_key", "left")
        .fillna({"worker_owned": False})
        .filter(f"worker_owned OR patients >= {min_patients}")
    )


def _group_by_worker_and_phone(reports: DataFrame) -> GroupedData:
    return reports.groupBy(
        "payment_phone", phone_key(col("patient_phone")).alias("phone_key")
    )


def _filter_shared_phones(edges: DataFrame) -> DataFrame:
    """Filter distinct worker-phone edges to phones with multiple workers, adding each phone's lowest worker number."""
    edges = edges.select("payment_phone", "phone_key").dropna()
    shared_phones = (
        edges.groupBy("phone_key")
        .agg(F.min("payment_phone").alias("least_worker"), count("*").alias("workers"))
        .filter("workers > 1")
        .drop("workers")
    )
    return lookup_join(edges, shared_phones, ["phone_key"], "inner")


def find_worker_rings(reports: DataFrame) -> DataFrame:
    """Return workers connected by shared phones, with their ring's ID (its lowest ``payment_phone``) and size."""
    edges = stage(
        _filter_shared_phones(stage(_group_by_worker_and_phone(reports).count()))
    )
    components = connected_components(edges.select("payment_phone", "least_worker"))
    sizes = components.groupBy(col("component").alias("ring_id")).agg(
        expr("count(*) + 1 AS ring_size")
    )
    members = (
        edges.groupBy("payment_phone")
        .agg(count("*").alias("shared_phones"))
        .join(
            components.withColumnRenamed("node", "payment_phone"),
            "payment_phone",
            "left",
        )
        .withColumn("ring_id", coalesce("component", "payment_phone"))
    )
    return lookup_join(members, sizes, ["ring_id"]).select(
        "payment_phone", "ring_id", "ring_size", "shared_phones"
    )


def propagate_suspicion(reports: DataFrame, iterations: int = 10) -> DataFrame:
    """Iteratively compute ``suspicion`` as the mean of a worker's denial rate and their shared phones' mean score."""
    usage = stage(
        _group_by_worker_and_phone(reports).agg(
            count("confirmed").alias("checked"),
            expr("count_if(NOT confirmed) AS denied"),
        )
    )
    rates = usage.groupBy("payment_phone").agg(
        expr("coalesce(try_divide(sum(denied), sum(checked)), 0) AS denial_rate")
    )
    edges = stage(
        LookupJoin(usage, ["payment_phone"]).join(
            _filter_shared_phones(usage).drop("least_worker"), rates
        )
    )
    by_phone = LookupJoin(edges, ["phone_key"])
    by_worker = LookupJoin(edges, ["payment_phone"])

    scores = edges.selectExpr("payment_phone", "denial_rate AS suspicion").distinct()
    for iteration in range(1, iterations + 1):
        phone_scores = (
            by_worker.join(edges, scores, "inner")
            .groupBy("phone_key")
            .agg(expr("avg(suspicion) AS taint"))
        )
        scores = (
            by_phone.join(edges, phone_scores, "inner")
            .groupBy("payment_phone")
            .agg(expr("(max(denial_rate) + avg(taint)) / 2 AS suspicion"))
        )
        if iteration % _STAGING_INTERVAL == 0 and iteration < iterations:
            scores = stage(scores)
    return rates.join(scores, "payment_phone", "left").withColumn(
        "suspicion", coalesce("suspicion", "denial_rate")
    )


def reused_patient_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient phones that undermine audit calls because they cover many patients or belong to a worker."""
    programme = Programme(spark, data_dir)
    sheets = programme.sheets
    worker_numbers = sheets.workers.select("payment_phone").union(
        sheets.roster.select("reporting_number")
    )
    return find_overused_phones(programme.field_reports(patients=True), worker_numbers)


def worker_phone_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of workers connected by shared patient phones, a sign of collusion."""
    return find_worker_rings(Programme(spark, data_dir).field_reports(patients=True))


def suspicion_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propagate visit denial rates across shared phones to rank workers with few audit calls."""
    reports = Programme(spark, data_dir).reports(patients=True)
    answers = clean_survey(spark, data_dir, settings)
    with_verdicts = reports_with_verdicts(
        reports, answers, "payment_phone", "patient_phone", "training"
    )
    return propagate_suspicion(with_verdicts.filter("NOT training"))
