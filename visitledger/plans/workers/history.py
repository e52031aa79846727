"""Change history of workers' postings and phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lag, max_by, min_by, struct

from visitledger.operators.graphs import resolve_chains
from visitledger.operators.joins import lookup_join
from visitledger.plans.workers.sheets import (
    ROSTER,
    Sheets,
    parse_roster,
    sheet_versions,
)
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.tables import publish_table
from visitledger.sources.tables import Tables

_POSTING_COLUMNS = ("training_date", "phone_ps", "treat", "chw_district")


def build_roster_history(sheet_files: DataFrame, roster_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging consecutive roster versions that list a number with the same posting."""
    versions = sheet_versions(sheet_files).filter(col("prefix") == ROSTER)
    postings = (
        parse_roster(roster_rows)
        .filter("reporting_number IS NOT NULL")
        .groupBy("file_id", "reporting_number")
        .agg(max_by(struct(*_POSTING_COLUMNS), "row_id").alias("posting"))
    )
    # After deduplication, each reporting number has at most one row per version.
    oldest_first = Window.partitionBy("reporting_number").orderBy(desc("age"))
    is_continuation = (
        lag(struct("age", "posting"))
        .over(oldest_first)
        .eqNullSafe(expr("struct(age + 1 AS age, posting)"))
    )
    return (
        lookup_join(postings, versions, ["file_id"], "inner")
        .withColumn("opens", ~is_continuation)
        .withColumn("spell_no", count_if("opens").over(oldest_first).cast("int"))
        .groupBy("reporting_number", "spell_no", "posting")
        .agg(
            F.min("last_modified").alias("valid_from"),
            min_by("replaced_at", "age").alias("valid_to"),
        )
        .select("reporting_number", "spell_no", "posting.*", "valid_from", "valid_to")
    )


def resolve_final_numbers(crosswalk: DataFrame) -> DataFrame:
    """Resolve each retired phone number to its final successor by following the crosswalk transitively."""
    resolved = resolve_chains(crosswalk.select("old_number", "new_payment_number"))
    return crosswalk.join(
        resolved.withColumnRenamed("node", "old_number"), "old_number"
    ).selectExpr(
        "old_number",
        "final AS final_number",
        "int(hops) AS hops",
        "looped",
        "final <> new_payment_number AS one_hop_wrong",
    )


def roster_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the history of each worker's trial arm, supervisor, district and training date."""
    tables = Tables(spark, data_dir)
    history = build_roster_history(
        tables.read("sheet_files"), tables.read("roster_rows")
    )
    return publish_table(history, "roster_history", settings.run_time, output_dir)


def resolve_number_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retired number's final successor, and whether it differs from the standard single-hop lookup."""
    return resolve_final_numbers(Sheets(Tables(spark, data_dir)).crosswalk)
