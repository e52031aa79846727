"""A stream must produce the same result when it fails after a write and retries the micro-batch."""

from __future__ import annotations

import re
import shutil
from datetime import datetime
from itertools import count, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests.small_programme import event, compute_message_id, write_programme, visit
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_query,
    collect_sorted_tuples,
    write_tables,
)
from visitledger.catalog import STREAMS, find_queries
from visitledger.session import configured
from visitledger.sinks.commits import CommitLog
from visitledger.streaming.base import Stream
from visitledger.streaming.replay import replay

HDFS_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
}


def run_with_failure(spark, data_dir: str, name: str, fail_on_write: int, monkeypatch):
    original_write = CommitLog.write
    original_catch_up = Stream.catch_up
    write_counter = count(1)
    failures = []

    def write_then_fail(commit_log, df, commit_id):
        written = original_write(commit_log, df, commit_id)
        if next(write_counter) == fail_on_write:
            raise OSError("lost the connection")
        return written

    def catch_up_with_restart(stream):
        try:
            original_catch_up(stream)
        except StreamingQueryException as error:
            failures.append(str(error))
            original_catch_up(stream)

    monkeypatch.setattr(CommitLog, "write", write_then_fail)
    monkeypatch.setattr(Stream, "catch_up", catch_up_with_restart)
    result_df = find_queries()[f"stream_{name}"](spark, data_dir)
    assert len(failures) == 1 and "lost the connection" in failures[0]
    return result_df


def test_event_log_stores_one_source_row_per_key(spark, awkward_dir, monkeypatch):
    stored_rows = collect_sorted_tuples(
        run_with_failure(spark, awkward_dir, "event_log", 2, monkeypatch)
    )
    sql = "SELECT event, event_time, record.message_id, record.sender_phone, updates.code FROM call_events"
    source_rows = set(connect_duckdb(awkward_dir).sql(sql).fetchall())
    assert set(stored_rows) <= source_rows
    assert (
        len(stored_rows)
        == len({row[:3] for row in stored_rows})
        == len({row[:3] for row in source_rows})
    )


@pytest.mark.usefixtures("no_broadcast")
def test_inbox_receives_each_submission_exactly_once(spark, awkward_dir):
    name = "stream_enriched_messages"
    assert_same_rows(
        find_queries()[name](spark, awkward_dir), run_reference_query(name, awkward_dir)
    )


@pytest.mark.parametrize(
    "name", ["sender_sessions", "silent_workers", "report_to_call"]
)
def test_time_ordered_feeds_match_reference_when_old_rows_are_skipped(
    spark, awkward_dir, tmp_path, name
):
    stream = STREAMS[name](spark, str(tmp_path), str(tmp_path / "store"), awkward_dir)
    boundaries = ["-infinity", "2018-09-02 00:15", "2018-11-04 00:05", "infinity"]
    for batch_index, (start, end) in enumerate(pairwise(boundaries)):
        for feed, ts_col in [
            ("raw_messages", "report_date"),
            ("call_events", "event_time"),
        ]:
            (tmp_path / f"{feed}.parquet").mkdir(exist_ok=True)
            rows = connect_duckdb(awkward_dir).sql(
                f"FROM {feed} WHERE {ts_col} >= '{start}' AND {ts_col} < '{end}'"
            )
            rows.to_parquet(
                str(tmp_path / f"{feed}.parquet" / f"{batch_index}.parquet")
            )
        stream.catch_up()
    assert_same_rows(stream.read(), run_reference_query(f"stream_{name}", awkward_dir))


@pytest.mark.usefixtures("no_broadcast")
def test_call_matching_scans_earlier_batches_only_twice_and_skips_invalid_rows(
    spark, tmp_path, scans
):
    # Synthetic cases: a call that arrives before its report, a duplicate call, and null timestamps or IDs.
    ada = visit("ADA", "2018-03-05")
    ben = visit("BEN", "2018-03-05")
    call_time = datetime(2018, 3, 5, 13)
    calls = [event("called", ada, call_time), event("attempted", ben, call_time)]
    invalid_calls = [("called", None, *calls[0][2:]), ("called", call_time, None, None)]
    batches = [
        {
            "raw_messages": [ada, ada, (None, *ben[1:])],
            "call_events": [*calls, *invalid_calls],
        },
        {},
        {
            "raw_messages": [ben, (datetime(2018, 3, 5, 11), *ada[1:])],
            "call_events": [calls[0], calls[0]],
        },
    ]
    stream = STREAMS["report_to_call"](spark, str(tmp_path), str(tmp_path / "store"))
    for batch_index, tables in enumerate(batches):
        batch_dir = write_tables(tmp_path / f"delivery-{batch_index}", tables)
        for feed in stream.feeds:
            (tmp_path / f"{feed}.parquet").mkdir(exist_ok=True)
            shutil.copy(
                f"{batch_dir}/{feed}.parquet",
                tmp_path / f"{feed}.parquet" / f"{batch_index}.parquet",
            )
        scans.clear()
        stream.catch_up()
    assert {
        scan_count for file, scan_count in scans.items() if "timeline/commit-0-" in file
    } == {2}
    waits_df = stream.read().select("event", "message_id", "wait_seconds")
    assert collect_sorted_tuples(waits_df) == [
        ("attempted", compute_message_id(ben), 3600),
        ("called", compute_message_id(ada), 7200),
    ]


def test_result_is_independent_of_batch_boundaries(spark, awkward_dir):
    result_df = replay(
        STREAMS["sender_sessions"], spark, awkward_dir, deliveries=10, max_batch_bytes=1
    )
    assert_same_rows(
        result_df, run_reference_query("stream_sender_sessions", awkward_dir)
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("options", "on_disk"), [({}, True), (HDFS_STATE_STORE_CONF, False)]
)
def test_state_store_defaults_to_rocksdb_and_only_hot_keys_are_salted(
    spark, tmp_path, capsys, options, on_disk
):
    messages = [visit(f"P{index}", "2018-11-05", sender="10") for index in range(50)]
    data_dir = write_programme(tmp_path / "data", raw_messages=messages)
    (tmp_path / "raw_messages.parquet").mkdir()
    shutil.copy(f"{data_dir}/raw_messages.parquet", tmp_path / "raw_messages.parquet")
    with configured(spark, options):
        query = STREAMS["daily_volume"](
            spark, str(tmp_path), str(tmp_path / "store"), data_dir
        ).start()
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    ) == on_disk
    query.explain()
    assert re.search(
        r"explode\(sequence\(0, .*xxhash64\(sender_phone.* (7 else 0|8 else 1)",
        capsys.readouterr().out,
    )
