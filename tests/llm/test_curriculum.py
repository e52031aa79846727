from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_dicts, collect_sorted_tuples
from visitledger.llm.curriculum import plan_curriculum, build_training_order
from visitledger.session import configured

DOCS_SCHEMA = "doc_id bigint, text string, source string"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


def test_sources_follow_schedules_regardless_of_partitioning(spark):
    rng = Random(1)
    weights_by_source = {
        "fading": [6, 0, 0, 0],
        "rising": [0, 1, 6],
        "scarce": [3],
        None: [1, 1],
    }
    sources = rng.choices(list(weights_by_source), [30, 40, 2, 30], k=3000)
    docs = create_df(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 9), source)
            for doc_id, source in enumerate(sources)
        ],
        DOCS_SCHEMA,
    )
    schedules_df = create_df(spark, list(weights_by_source.items()), SCHEDULES_SCHEMA)
    stream = collect_dicts(
        build_training_order(
            plan_curriculum(docs, schedules_df, volume=1.2, max_epochs=2)
        )
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_plan_df = plan_curriculum(
            docs.repartition(5), schedules_df, volume=1.2, max_epochs=2
        )
        assert stream == collect_dicts(build_training_order(repartitioned_plan_df))

    positions = [row["position"] for row in stream]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    sizes, targets = (
        {row["source"]: row[column] for row in stream}
        for column in ("source_size", "target")
    )
    remaining_budget = 1.2 * sum(sizes.values()) - 2 * sizes["scarce"]
    redistributed_targets = {
        "fading": remaining_budget / 4,
        "rising": remaining_budget / 2,
        None: remaining_budget / 4,
    }
    assert targets == pytest.approx(
        redistributed_targets | {"scarce": 2 * sizes["scarce"]}
    )

    position_grid = np.linspace(0, 1, 100_001)
    for source, weights in weights_by_source.items():
        cumulative_weights = np.interp(
            position_grid, np.linspace(0, 1, len(weights)), weights
        ).cumsum()
        for step in range(10_000, len(position_grid), 10_000):
            cumulative_size = sum(
                row["size"]
                for row in stream
                if row["source"] == source and row["position"] <= position_grid[step]
            )
            assert cumulative_size == pytest.approx(
                targets[source] * cumulative_weights[step] / cumulative_weights[-1],
                abs=5,
            )


def test_handles_edge_case_rows_and_schedules(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (2, None, "s"),
        (3, "", "mute"),
        (4, "a", "unlisted"),
        (5, "a", "off"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, (None, "a " * 90_000, "s")], DOCS_SCHEMA),
        "SIZE",
        "draw",
        "cell",
        "position",
    )
    schedules_df = create_df(
        spark,
        [("s", [None, 1]), ("s", None), ("mute", [1]), ("off", [-1]), ("off", [])],
        SCHEDULES_SCHEMA,
    )
    plan_df = plan_curriculum(docs, schedules_df, volume=9, max_epochs=3)
    expected_allocations = [
        (1, 6),
        (1, 6),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 0),
        (None, 270_000),
    ]
    assert collect_sorted_tuples(plan_df.select("doc_id", "taken", "draw", "cell")) == [
        (*row, "clutter", "clutter") for row in expected_allocations
    ]
    assert [row["epoch"] for row in collect_dicts(build_training_order(plan_df))] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_planning_shuffles_text_column_once(spark, capsys):
    docs = create_df(spark, [(1, "a b", ""), (2, "c", None)], DOCS_SCHEMA)
    plan_df = plan_curriculum(
        docs, create_df(spark, [("", [1]), (None, [1])], SCHEDULES_SCHEMA)
    )
    plan_df.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput.*column_1#", capsys.readouterr().out)) == 1
    )
    assert collect_sorted_tuples(plan_df.select("doc_id", "source_size")) == [
        (1, 2),
        (2, 1),
    ]
