"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from visitledger.catalog import find_queries
from visitledger.session import configured


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    def explain(query_name: str) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            find_queries()[query_name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("no_broadcast")
def test_large_enrichment_shuffles_messages_once_by_id_and_once_by_salted_sender(plan):
    plan_text = plan("enriched_messages")
    shuffle_keys = sorted(
        re.sub(r"#\d+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), 8\)", plan_text)
    )
    assert shuffle_keys == [
        "_groupingexpression",
        "message_id",
        "sender_phone, _salt",
        "sender_phone, _salt",
    ]
    assert "Broadcast" not in plan_text


def test_deduplication_uses_partial_aggregation_before_shuffle(plan):
    assert re.search(
        r"Exchange hashpartitioning\(message_id.*\n.*partial_min",
        plan("dedup_messages"),
    )


def test_latest_sheet_filter_is_pushed_down(plan):
    assert "EqualTo(file_id,1)" in plan("load_roster")


def test_event_flags_prunes_schema_to_event_and_message_id(plan):
    assert "ReadSchema: struct<event:string,record:struct<message_id:string>>" in plan(
        "event_flags"
    )


def test_pages_and_responses_are_each_parsed_once(plan):
    assert plan("clean_survey").count("from_json(") == 2


@pytest.mark.parametrize(
    "name", ["payee_statements", "worker_retention", "patient_follow_up"]
)
def test_plan_has_no_single_partition_cartesian_nested_loop_or_python_operators(
    plan, name
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python", plan(name)
    )
