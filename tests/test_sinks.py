from __future__ import annotations

import csv
import tempfile
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import create_df, collect_sorted_tuples
from visitledger.folders import COMPLETION_MARKER, Folder, short_lived_scratch
from visitledger.functions.times import timestamp_lit
from visitledger.operators.staging import stage
from visitledger.sinks.event_log import EventLog
from visitledger.sinks.keyed_table import KeyedTable
from visitledger.sources.schemas import CALL_EVENT_SCHEMA

RUN_TIME = datetime(2018, 12, 1, 2)


def test_keyed_table_upserts_are_idempotent_across_compactions(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], merge_every=2)
    assert collect_sorted_tuples(table.read()) == []

    assert table.upsert(create_df(spark, [("a", 1), ("b", 1), (None, 1)], schema), 0)
    assert table.upsert(
        create_df(
            spark, [("a", 2, False), ("b", 2, True)], f"{schema}, _deleted boolean"
        ),
        3,
    )
    assert not table.upsert(create_df(spark, [("a", 99)], schema), 3)
    assert collect_sorted_tuples(
        table.read(before=3, matching=create_df(spark, [(None,)], "key string"))
    ) == [(None, 1)]
    with pytest.raises(ValueError, match="older"):
        table.upsert(create_df(spark, [], schema), 2)
    table.replace(table.read(), create_df(spark, [("b", 3), (None, 1)], schema), 4)

    assert collect_sorted_tuples(table.read()) == [("b", 3), (None, 1)]
    assert collect_sorted_tuples(table.changes(4)) == [("b", 3)]
    assert collect_sorted_tuples(table.read(before=4)) == [("a", 2), (None, 1)]
    assert collect_sorted_tuples(table.read(with_version=True)) == [
        ("b", 3, 4),
        (None, 1, 0),
    ]
    assert (tmp_path / "commit-0-3-1").exists() and not table.upsert(
        create_df(spark, [("a", 99)], schema), 0
    )
    with pytest.raises(ValueError, match="merged"):
        table.read(before=3)


def test_partial_compaction_bounds_folder_count_and_preserves_deletes(spark, tmp_path):
    schema = "key int, value int"
    table, expected = (
        KeyedTable(spark, str(tmp_path), schema, ["key"], merge_every=2),
        {},
    )
    for version in range(15):
        changes = [
            (version, version, False),
            *([(version - 8, None, True)] if version % 3 == 0 else []),
        ]
        table.upsert(create_df(spark, changes, f"{schema}, _deleted boolean"), version)
        expected |= {key: value for key, value, _ in changes}
        assert len(list(tmp_path.iterdir())) <= 8
    assert collect_sorted_tuples(table.read()) == [
        row for row in expected.items() if row[1] is not None
    ]
    scanned_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_folders == {
        "commit-0-7-3",
        "commit-8-11-2",
        "commit-12-13-1",
        "commit-14-14-0",
    }


def test_folders_of_other_runs_are_never_removed(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / COMPLETION_MARKER).touch()
    folder = Folder(spark, str(tmp_path))
    with folder.publishing("ours") as path:
        Path(path).mkdir()
    for entry in folder.published("*"):
        folder.remove_own(entry)
    assert folder.glob("*") == ["theirs"]


def test_time_filtered_read_does_not_scan_old_rows(spark, tmp_path):
    schema = "id int, seen timestamp_ntz"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], time="seen")
    old_rows = [(row_id, datetime(2018, 1, 1)) for row_id in range(100)]
    recent_rows = [(100, RUN_TIME)]
    table.upsert(
        create_df(spark, old_rows, schema).union(create_df(spark, recent_rows, schema)),
        0,
    )

    df = table.read(since=timestamp_lit(RUN_TIME))
    assert list(map(tuple, df.collect())) == recent_rows
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() == 1


def test_event_log_never_updates_or_duplicates_events(spark, tmp_path):
    def create_events_df(code: str, *times: datetime | None):
        return create_df(
            spark,
            [(None, time, {"message_id": "m"}, (code,)) for time in times],
            CALL_EVENT_SCHEMA,
        )

    times = [
        datetime(1970, 1, 1),
        datetime(2018, 6, 1),
        datetime(2018, 6, 2, 23, 59),
        None,
    ]
    log = EventLog(spark, str(tmp_path), merge_every=2)
    assert log.insert_absent(create_events_df("first", *times, *times)) == (8, 4)
    assert log.insert_absent(
        create_events_df("second", *times, datetime(2018, 5, 1))
    ) == (5, 1)
    assert log.insert_absent(create_events_df("third", None)) == (1, 0)
    assert collect_sorted_tuples(
        log.read().groupBy("updates.code", "commit").count()
    ) == [("first", 0, 4), ("second", 1, 1)]
    assert (tmp_path / "commit-0-1-1").exists()


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_scoped_paths(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    outer_df = stage(spark.range(1))
    with short_lived_scratch(spark):
        scoped_df = stage(spark.range(1))
        assert scoped_df.count() == 1
    outer_path, scoped_path = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (outer_df, scoped_df)
    )
    assert (
        outer_path.is_relative_to(urlparse(shared_dir).path)
        and outer_path.exists()
        and not scoped_path.exists()
    )
