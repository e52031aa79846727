"""Patient entity resolution across name spellings, and analysis of consecutive visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    count,
    datediff,
    expr,
    lead,
    monotonically_increasing_id,
)

from visitledger.operators.graphs import connected_components
from visitledger.operators.joins import lookup_join
from visitledger.operators.similar_text import build_single_edit_edges
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme, with_patient_keys

PATIENT_KEY = ("phone_key", "name_key")


def summarize_service_transitions(reports: DataFrame) -> DataFrame:
    """Summarize the count and gap in days of consecutive patient visits for each pair of services."""
    # Deduplicate to at most one visit per patient, day and service, however often it was reported.
    visits = (
        with_patient_keys(reports)
        .select(*PATIENT_KEY, "service_date", "code")
        .dropna()
        .distinct()
    )
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("service_date", "code")
    return (
        visits.select(
            "code",
            lead("code").over(patient_window).alias("next_code"),
            datediff(lead("service_date").over(patient_window), "service_date").alias(
                "gap"
            ),
        )
        .groupBy("code", "next_code")
        .agg(
            count("*").alias("visits"),
            expr("count_if(gap <= 30) AS within_30_days"),
            avg("gap").alias("mean_gap_days"),
        )
    )


def canonicalize_patient_names(reports: DataFrame) -> DataFrame:
    """Map each name to the most frequent spelling with the same phone that is reachable by a chain of single edits."""
    spellings = stage(
        with_patient_keys(reports)
        .dropna(subset=list(PATIENT_KEY))
        .groupBy(*PATIENT_KEY)
        .agg(count("*").alias("messages"))
        .withColumn("node", monotonically_increasing_id())
    )
    edges = build_single_edit_edges(
        spellings, node="node", block="phone_key", text="name_key"
    )
    # Most spellings have no edges, so only connected ones are grouped. The rest are their own canonical name.
    members = connected_components(edges).selectExpr(
        "explode(array(node, component)) AS node", "component"
    )
    connected_spellings = stage(spellings.join(members.distinct(), "node"))
    canonical_names = connected_spellings.groupBy("component").agg(
        expr("min_by(name_key, struct(-messages, name_key)) AS commonest"),
        count("*").alias("size"),
    )
    resolved_nodes = lookup_join(
        connected_spellings.select("node", "component"), canonical_names, ["component"]
    )
    return spellings.join(resolved_nodes, "node", "left").selectExpr(
        *PATIENT_KEY,
        "coalesce(commonest, name_key) AS canonical_name",
        "messages",
        "coalesce(size, 1) AS spellings",
    )


def patient_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure continuity of care from patients' service transitions and the time between visits."""
    return summarize_service_transitions(
        Programme(spark, data_dir).field_reports(patients=True)
    )


def patient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants of a patient's name to one identity so typos do not inflate patient counts."""
    return canonicalize_patient_names(
        Programme(spark, data_dir).field_reports(patients=True)
    )
