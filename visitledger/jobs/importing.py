"""Ingests source system files from a landing folder into a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from visitledger.folders import Folder
from visitledger.plans.workers.sheets import CROSSWALK, ENDLINE, ROSTER
from visitledger.sources.documents import read_documents
from visitledger.sources.schemas import TABLE_SCHEMAS
from visitledger.sources.tables import create_empty_df
from visitledger.sources.uploads import list_uploads, read_saved_pages, read_uploads

log = logging.getLogger(__name__)

_DOCUMENT_TABLES = ("raw_messages", "call_events", "legacy_messages")
_SHEET_TABLES = {
    "roster_rows": ROSTER,
    "endline_rows": ENDLINE,
    "crosswalk_rows": CROSSWALK,
}


def read_landing_tables(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """Read the tables available in a landing folder, keyed by table name.

    The folder may contain ``raw_messages``, ``call_events`` and ``legacy_messages`` as JSON Lines,
    ``survey_pages`` as saved responses, and ``sheets`` with roster, endline and crosswalk uploads.
    """
    landing = Folder(spark, landing_dir)
    tables = {
        name: read_documents(spark, landing.child(name), name)
        for name in _DOCUMENT_TABLES
        if landing.has(name)
    }
    if landing.has("survey_pages"):
        tables["survey_pages"] = read_saved_pages(spark, landing.child("survey_pages"))
    if landing.has("sheets"):
        tables["sheet_files"] = list_uploads(spark, landing.child("sheets"))
        for name, prefix in _SHEET_TABLES.items():
            tables[name] = read_uploads(
                tables["sheet_files"], landing.child("sheets"), prefix, name
            )
    return tables


def import_landing_tables(spark: SparkSession, landing_dir: str, data_dir: str) -> None:
    """Write every input table to a new data folder. A restart skips tables that are already complete."""
    target = Folder(spark, data_dir)
    landing_tables = read_landing_tables(spark, landing_dir)
    for name, schema in TABLE_SCHEMAS.items():
        if target.find(f"{name}.parquet"):
            log.info("Keeping %s, which is already complete", name)
            continue
        if target.has(f"{name}.parquet"):
            raise FileExistsError(
                f"{target.child(name)}.parquet is not a complete import; use a new folder"
            )
        if name not in landing_tables:
            log.warning("Nothing was delivered for %s, which will be empty", name)
        with target.publishing(f"{name}.parquet") as path:
            landing_tables.get(name, create_empty_df(spark, schema)).write.parquet(path)
