"""Tests for job output, logging and restart behaviour."""

from __future__ import annotations

import csv
import logging
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_reference_query, collect_dicts
from visitledger.jobs.backfills import (
    backfill_dates,
    convert_dates,
    event_backfill,
    open_document_store,
)
from visitledger.jobs.report_store import ReportStore, incremental_enrichment
from visitledger.plans.calls.events import validate_call_events
from visitledger.sinks.keyed_table import KeyedTable
from visitledger.sources.tables import Tables

RUN_TIMESTAMP = "2018-12-01_00-00-00"


@pytest.fixture(autouse=True)
def capture_info(caplog):
    caplog.set_level(logging.INFO, "visitledger")


def read_exported_rows(export_dir: Path) -> list[dict]:
    return [
        row
        for part_file in sorted(export_dir.glob("*.csv"))
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_incremental_enrichment_matches_full_refresh_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_df, second_df = (
        incremental_enrichment(spark, awkward_dir, str(tmp_path), datetime(2018, 10, 1))
        for _ in range(2)
    )
    expected = run_reference_query("enriched_messages", awkward_dir)
    stored_df = ReportStore(spark, str(tmp_path / "report_store")).reports.read()
    assert_same_rows(stored_df.select(expected.schema.names), expected)
    assert_same_rows(first_df, second_df)


@pytest.mark.parametrize(
    ("migrate", "marker"), [(backfill_dates, "changed"), (convert_dates, "converted")]
)
def test_date_migration_reruns_flag_no_rows_across_merges(
    spark, awkward_dir, tmp_path, migrate, marker
):
    documents_df = Tables(spark, awkward_dir).read("legacy_messages")
    store = KeyedTable(
        spark, str(tmp_path), documents_df.schema, ["legacy_id"], merge_every=2
    )
    store.upsert(documents_df, 0)
    assert [migrate(store).filter(marker).isEmpty() for _ in range(4)] == [
        False,
        True,
        True,
        True,
    ]


def test_event_backfill_rerun_inserts_no_rows(spark, awkward_dir, tmp_path, caplog):
    first_df, second_df = (
        event_backfill(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df.drop("inserted"), first_df.drop("inserted"))
    assert second_df.filter("inserted").isEmpty()
    assert f"of which {first_df.filter('inserted').count()} were new" in caplog.text


@pytest.mark.parametrize(
    ("migrate", "marker"), [(backfill_dates, "changed"), (convert_dates, "converted")]
)
def test_date_migrations_update_only_date_columns_and_are_idempotent(
    spark, awkward_dir, tmp_path, migrate, marker
):
    documents_df = Tables(spark, awkward_dir).read("legacy_messages")
    first_df, second_df = (
        migrate(open_document_store(documents_df, str(tmp_path))) for _ in range(2)
    )
    assert not first_df.filter(marker).isEmpty() and second_df.filter(marker).isEmpty()
    assert_same_rows(second_df.drop(marker), first_df.drop(marker))
    date_cols = ("service_date", "service_time")
    assert_same_rows(second_df.drop(marker, *date_cols), documents_df.drop(*date_cols))


def test_quarantine_preserves_full_events_and_logs_counts(
    spark, awkward_dir, tmp_path, caplog
):
    invalid_count = validate_call_events(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).count()
    events_df = Tables(spark, awkward_dir).read("call_events")
    quarantined_df = spark.read.parquet(
        str(tmp_path / f"quarantined_call_events-{RUN_TIMESTAMP}")
    )
    assert collect_dicts(quarantined_df.drop("problem").exceptAll(events_df)) == []
    assert (
        f"{events_df.count() - invalid_count} good, {invalid_count} quarantined"
        in caplog.text
    )
