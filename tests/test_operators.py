"""Tests that compare the generic operators with brute-force implementations on skewed inputs."""

from __future__ import annotations

import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    date_from_unix_date,
    expr,
    floor,
    sort_array,
    spark_partition_id,
)

from tests.support import assert_same_rows, create_df, collect_sorted_tuples
from visitledger.operators.graphs import connected_components, resolve_chains
from visitledger.operators.joins import fits_broadcast, null_safe_join, lookup_join
from visitledger.operators.nearest import join_nearest_by_day, join_neighbours_by_day
from visitledger.operators.ordered import exact_median, add_row_numbers, running_min
from visitledger.operators.sieve import BloomFilter
from visitledger.operators.similar_text import EditDistanceJoin, build_single_edit_edges
from visitledger.operators.spans import merge_spans, aggregate_slot_spans
from visitledger.operators.staging import stage
from visitledger.session import configured

SKEWED_GROUP_KEYS = ["hot"] * 6 + ["a", "b", None]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its component, omitting nodes that map to themselves."""
    components: dict = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def random_texts(rng: Random, count: int, alphabet: str, max_length: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_join_matches_unsalted_join(spark, how, nulls_match):
    fact_df = create_df(
        spark,
        [(key, i % 40) for i, key in enumerate(SKEWED_GROUP_KEYS * 30)],
        "key string, fact int",
    )
    dim_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, detail int",
    )
    expected_df = (
        null_safe_join(fact_df, dim_df, ["key"], how)
        if nulls_match
        else fact_df.join(dim_df, "key", how)
    )
    assert_same_rows(
        lookup_join(fact_df, dim_df, ["key"], how, nulls_match=nulls_match), expected_df
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    fact_df = spark.range(40_000, numPartitions=1).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key", "id"
    )
    dim_df = spark.range(-1, 40_000).selectExpr("id AS key", "id AS detail")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = collect_sorted_tuples(
            lookup_join(fact_df, dim_df, ["key"]).groupBy(spark_partition_id()).count()
        )
    assert sum(size for _, size in partition_sizes) == 40_000
    assert max(size for _, size in partition_sizes) < 0.25 * 40_000


def test_only_tables_of_known_small_size_are_broadcast(spark):
    staged_df = stage(spark.range(1000))
    assert fits_broadcast(staged_df.join(staged_df, "id"))
    assert not fits_broadcast(spark.range(10**9).limit(1))
    assert not fits_broadcast(spark.createDataFrame([(1,)], "id int"))


@pytest.mark.parametrize("sliced", [False, True])
def test_rows_are_numbered_across_slices(spark, sliced):
    rng = Random(1)
    rows = [
        (rng.choice(SKEWED_GROUP_KEYS), value)
        for value in rng.sample(range(-500, 500), 400)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(
            create_df(spark, rows, "team string, value int"),
            "place",
            group=["team"],
            order=["value"],
            slice_by=floor(col("value") / 37) if sliced else None,
        )
    expected = [
        (team, value, sum(t == team and v <= value for t, v in rows))
        for team, value in rows
    ]
    assert Counter(collect_sorted_tuples(numbered_df)) == Counter(expected)


def test_running_min_carries_across_slices(spark):
    rng = Random(2)
    values = [
        rng.choice([None, 300 - step + rng.randint(0, 90)]) for step in range(300)
    ]
    df = create_df(spark, list(enumerate(values)), "step int, value int")
    running_min_df = running_min(
        df, "low", col("value"), group=[], order=["step"], slice_by=expr("step DIV 7")
    )
    expected = accumulate(
        values,
        lambda acc, value: min(
            (v for v in (acc, value) if v is not None), default=None
        ),
    )
    assert [
        min_value for *_, min_value in collect_sorted_tuples(running_min_df)
    ] == list(expected)


def test_exact_median(spark):
    rng = Random(3)
    values_by_team = {
        team: [rng.randint(0, 12) / 4 for _ in range(rng.randint(1, 9))]
        for team in [None, *range(60)]
    }
    rows = [
        (team, value)
        for team, values in values_by_team.items()
        for value in [*values, None]
    ] + [(-1, None)]
    medians_df = exact_median(
        create_df(spark, rows, "team int, x double"),
        "median",
        "x",
        group=["team"],
        slice_width=0.6,
    )
    assert dict(collect_sorted_tuples(medians_df)) == {
        team: statistics.median(values) for team, values in values_by_team.items()
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(4)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ] * 2
    assert dict(
        collect_sorted_tuples(
            connected_components(create_df(spark, edges, "a int, b int"))
        )
    ) == reference_connected_components(edges)


def test_resolve_chains_finds_terminal_nodes_and_cycles(spark):
    rng = Random(5)
    successors = {node: rng.randrange(100, 320) for node in range(100, 300)}
    successors |= {node: node + 1 for node in [*range(60), *range(1000, 1100)]} | {
        60: 37,
        1100: 1100,
        70: 71,
        71: 70,
    }

    def traverse_chain(start: int) -> tuple:
        visited = [start]
        while (next_node := successors.get(visited[-1], visited[-1])) != visited[-1]:
            if next_node in visited:
                return start, min(visited[visited.index(next_node) :]), None, True
            visited.append(next_node)
        return start, visited[-1], len(visited) - 1, False

    resolved_df = resolve_chains(
        create_df(spark, list(successors.items()), "old int, new int")
    )
    assert collect_sorted_tuples(resolved_df) == sorted(map(traverse_chain, successors))


def test_single_edit_edges_yield_same_components_as_all_pairs(spark):
    rng = Random(6)
    texts = list(
        enumerate(
            (block, text)
            for block in "xy"
            for text in random_texts(rng, 150, "abcé👶", 6)
        )
    )
    df = create_df(
        spark,
        [(node, *text) for node, text in texts],
        "id int, block string, text string",
    )
    single_edit_pairs = [
        (m, n)
        for (m, a), (n, b) in product(texts, texts)
        if a[0] == b[0] and edit_distance(a[1], b[1]) == 1
    ]
    edges = collect_sorted_tuples(
        build_single_edit_edges(df, node="id", block="block", text="text")
    )
    assert set(edges) <= set(single_edit_pairs)
    assert reference_connected_components(edges) == reference_connected_components(
        single_edit_pairs
    )


@pytest.fixture(scope="module")
def similar_texts(spark) -> tuple:
    """Return the probe and candidate DataFrames, and all expected pairs within edit distance 2."""
    rng, long_text = Random(7), "abc" * 400
    probes = [
        *random_texts(rng, 200, "a👶", 12),
        long_text[1:900] + "z" + long_text[900:],
        long_text + "xyz",
    ]
    candidates = [*random_texts(rng, 200, "a👶", 12), long_text]
    similar_length_pairs = (
        (a, b) for a, b in product(probes, candidates) if abs(len(a) - len(b)) <= 2
    )
    return (
        create_df(
            spark,
            [(1, text) for text in probes] + [(2, long_text), (None, long_text)],
            "block int, probe string",
        ),
        create_df(
            spark,
            [(1, text) for text in candidates * 2] + [(None, long_text)],
            "block int, known string",
        ),
        sorted(
            (1, a, b, distance)
            for a, b in similar_length_pairs
            if (distance := edit_distance(a, b)) <= 2
        ),
    )


@pytest.mark.parametrize("edits", [1, 2])
@pytest.mark.parametrize("crowd", [1, 1000])
def test_edit_distance_join_finds_all_pairs_within_threshold(
    similar_texts, edits, crowd
):
    probes_df, candidates_df, pairs = similar_texts
    matches_df = EditDistanceJoin(["block"], "probe", "known", crowd).within(
        probes_df, candidates_df, edits
    )
    assert collect_sorted_tuples(matches_df) == [
        pair for pair in pairs if pair[3] <= edits
    ]


def test_closest_returns_matches_at_minimum_edit_distance(similar_texts):
    probes_df, candidates_df, pairs = similar_texts
    min_distances = {
        probe: distance
        for _, probe, _, distance in sorted(pairs, key=lambda pair: -pair[3])
    }
    closest_df = EditDistanceJoin(["block"], "probe", "known").closest(
        probes_df, candidates_df
    )
    assert collect_sorted_tuples(closest_df) == [
        pair for pair in pairs if pair[3] == min_distances[pair[1]]
    ]


def test_join_nearest_by_day(spark):
    rng = Random(8)
    days = [None, *(date(2018, 1, day) for day in range(1, 25))]
    keys = [*SKEWED_GROUP_KEYS, *"cdefghij"]
    probes = [(rng.choice(keys), rng.choice(days), probe_id) for probe_id in range(300)]
    candidates = [
        (rng.choice(keys), rng.choice(days), candidate_id) for candidate_id in range(25)
    ] + [("c", None, 99)]

    def find_nearest(key: str | None, day: date | None) -> tuple:
        gaps = [
            (candidate_id, day and other_day and abs(day - other_day).days)
            for k, other_day, candidate_id in candidates
            if k == key
        ]
        return min(
            gaps, key=lambda gap: (gap[1] is None, gap[1], gap[0]), default=(None, None)
        )

    nearest_df = join_nearest_by_day(
        create_df(spark, probes, "key string, day date, probe int"),
        create_df(spark, candidates, "key string, day date, choice int"),
        on=["key"],
        day="day",
        pick="choice",
    )
    assert Counter(collect_sorted_tuples(nearest_df)) == Counter(
        (*probe, *find_nearest(*probe[:2])) for probe in probes
    )


def test_spans_merge_at_max_gap_and_when_bridged_by_late_row(spark):
    gap = timedelta(minutes=10)
    start = datetime(2018, 11, 3, 23, 55)

    def build_spans(*offsets: timedelta):
        df = create_df(
            spark,
            [(1, start + offset) for offset in offsets],
            "key int, time timestamp_ntz",
        )
        return aggregate_slot_spans(df, key=["key"], time="time", width=gap)

    offset_past_gap = 2 * gap + timedelta(microseconds=1)
    merged_df = merge_spans(
        build_spans(0 * gap, gap, gap, offset_past_gap), key=["key"], max_gap=gap
    )
    assert collect_sorted_tuples(merged_df) == [
        (1, start, start + gap, 3),
        (1, start + offset_past_gap, start + offset_past_gap, 1),
    ]
    remerged_df = merge_spans(
        merged_df.unionByName(build_spans(1.5 * gap)), key=["key"], max_gap=gap
    )
    assert collect_sorted_tuples(remerged_df) == [
        (1, start, start + offset_past_gap, 5)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr(
        "id", "if(id % 7 = 0, NULL, string(id % 3)) AS `a.b`"
    )
    bloom_filter = BloomFilter(df.filter("id % 10 = 0"), df.columns)
    true_positives, passed_count = (
        bloom_filter.passed(df).selectExpr("count_if(id % 10 = 0)", "count(*)").first()
    )
    assert (
        true_positives == 10_000
        and passed_count < 10_100
        and bloom_filter.stopped(df).count() == 100_000 - passed_count
    )


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    bloom_filter = BloomFilter(
        df.filter("id % 10 = 0"), ["id"], expected_keys=20_000_000
    )
    true_positives, passed_count = (
        bloom_filter.passed(df).selectExpr("count_if(id % 10 = 0)", "count(*)").first()
    )
    assert true_positives == 10_000 and passed_count < 10_100


def test_join_neighbours_matches_same_day_and_nearest_day_on_each_side(spark):
    def create_dated_df(rows: list[tuple], value_col: str):
        df = create_df(spark, rows, f"key int, day int, {value_col} string")
        return df.withColumn("day", date_from_unix_date("day"))

    candidates = [
        (1, day, value)
        for day, values in {1: "a", 3: "bc", 5: "d", 9: "efg", 12: "h"}.items()
        for value in values
    ]
    probes_df = create_dated_df(
        [(1, 5, "on a day"), (1, 2, "between"), (2, 5, "alone")], "probe"
    )
    neighbours_df = join_neighbours_by_day(
        probes_df,
        create_dated_df(candidates, "pick"),
        on=["key"],
        day="day",
        pick="pick",
    )
    matches_df = neighbours_df.groupBy("probe").agg(
        array_join(sort_array(collect_list("pick")), "")
    )
    assert collect_sorted_tuples(matches_df) == [
        ("between", "abc"),
        ("on a day", "bcdefg"),
    ]
