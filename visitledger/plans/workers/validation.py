"""Data quality checks for rows in the latest sheets that would cause misdirected or missed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from visitledger.functions.columns import condition_labels
from visitledger.plans.workers.sheets import (
    CROSSWALK,
    ENDLINE,
    Sheets,
    deduplicate_by_phone,
    parse_endline,
    remap_phone,
)
from visitledger.sources.tables import Tables


def _find_problems(
    sheet_name: str, rows: DataFrame, deduplicated_rows: DataFrame, **conditions: str
) -> DataFrame:
    """Return one row per input row and matching condition. Conditions can use ``won`` (kept by deduplication)."""
    flagged_rows = rows.join(
        deduplicated_rows.select("row_id", lit(True).alias("won")), "row_id", "left"
    )
    labels = condition_labels(
        **{problem: expr(predicate) for problem, predicate in conditions.items()}
    )
    problems = flagged_rows.fillna({"won": False}).select(
        "row_id", explode(labels).alias("problem")
    )
    return problems.dropna().select(lit(sheet_name).alias("sheet"), "*")


def find_roster_problems(roster: DataFrame, crosswalk: DataFrame) -> DataFrame:
    rows = roster.select(
        "row_id",
        "reporting_number",
        "training_date",
        "treat",
        "phone_ps",
        "chw_district",
    )
    return _find_problems(
        "roster",
        rows,
        deduplicate_by_phone(rows.select("row_id", "reporting_number"), crosswalk),
        no_number="reporting_number IS NULL",
        bad_date="training_date IS NULL",
        bad_arm="treat IS NULL OR treat NOT BETWEEN 0 AND 3",
        no_supervisor="phone_ps IS NULL",
        no_district="chw_district IS NULL",
        superseded="reporting_number IS NOT NULL AND NOT won",
    )


def find_endline_problems(endline_rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    rows = parse_endline(endline_rows)
    return _find_problems(
        "endline",
        rows,
        deduplicate_by_phone(rows.dropna(), crosswalk),
        no_number="reporting_number IS NULL",
        bad_date="endline IS NULL",
        superseded="reporting_number IS NOT NULL AND endline IS NOT NULL AND NOT won",
    )


def find_crosswalk_problems(
    crosswalk_rows: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    has_both_numbers = "old_number IS NOT NULL AND last_number IS NOT NULL"
    rows = crosswalk_rows.withColumn("successor", col("last_number").cast("string"))
    return _find_problems(
        "crosswalk",
        remap_phone(rows, crosswalk, "successor", "after_successor"),
        crosswalk_rows.filter(has_both_numbers)
        .groupBy("old_number")
        .agg(F.max("row_id").alias("row_id")),
        no_number=f"NOT ({has_both_numbers})",
        superseded=f"{has_both_numbers} AND NOT won",
        chained="won AND after_successor <> successor",
    )


def sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest roster, endline and crosswalk, returning one row per sheet row and failed check."""
    tables = Tables(spark, data_dir)
    sheets = Sheets(tables)
    endline_rows = sheets.version_rows(ENDLINE, tables.read("endline_rows"))
    crosswalk_rows = sheets.version_rows(CROSSWALK, tables.read("crosswalk_rows"))
    return (
        find_roster_problems(sheets.roster, sheets.crosswalk)
        .unionByName(find_endline_problems(endline_rows, sheets.crosswalk))
        .unionByName(find_crosswalk_problems(crosswalk_rows, sheets.crosswalk))
    )
