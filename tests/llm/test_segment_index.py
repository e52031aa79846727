from __future__ import annotations

from tests.support import collect_sorted_tuples
from visitledger.llm.segment_index import assign_join_blocks, pool_posting_lists


def test_dominant_component_joins_each_outside_node_once_without_replication(spark):
    dominant_nodes = range(3, 2003)
    outside_nodes = range(3)
    postings_df = spark.range(2003).selectExpr(
        "id AS node",
        "least(id, 3) AS component",
        "3L AS commonest",
        "5 AS search_blocks",
        "8 AS index_blocks",
    )
    probe_df, index_df = assign_join_blocks(postings_df, postings_df)
    join_keys = ["outsiders_only", "block"]
    for side_df in (probe_df, index_df):
        block_sizes = [
            size
            for *_, size in collect_sorted_tuples(
                side_df.filter("component = commonest").groupBy(join_keys).count()
            )
        ]
        assert (
            sum(block_sizes) == len(dominant_nodes)
            and max(block_sizes) < len(dominant_nodes) / 4
        )

    pairs_df = (
        probe_df.select(*join_keys, "node")
        .join(index_df.selectExpr(*join_keys, "node AS other"), join_keys)
        .select("node", "other")
    )
    expected = [
        (node, other)
        for node in outside_nodes
        for other in (*outside_nodes, *dominant_nodes)
    ]
    expected += [(node, other) for node in dominant_nodes for other in outside_nodes]
    assert sorted(collect_sorted_tuples(pairs_df)) == sorted(expected)


def build_pooled_lists(spark, membership_condition: str):
    """Pool 40 posting lists over 40 singleton components and one component of 400 sets.

    ``membership_condition`` is a SQL predicate that selects the lists each set belongs to.
    """
    sets_df = spark.range(440).selectExpr(
        "2 * id AS visit", "id AS node", "least(id, 40) AS component"
    )
    lists_df = spark.range(40).selectExpr(
        "id AS signature", "true AS whole", "explode(array(true, false)) AS searches"
    )
    return pool_posting_lists(
        sets_df.crossJoin(lists_df).filter(membership_condition),
        sets_df.selectExpr("visit", "7 AS band"),
        0,
    )


def test_overlapping_posting_lists_of_dominant_component_are_merged(spark):
    postings_df = build_pooled_lists(spark, "node % 40 <> signature")
    assert [
        size
        for *_, size in collect_sorted_tuples(
            postings_df.groupBy("signature", "searches").count()
        )
    ] == [440, 440]


def test_posting_lists_stay_separate_when_merging_would_add_pairs(spark):
    postings_df = build_pooled_lists(spark, "node % 40 = signature")
    assert collect_sorted_tuples(postings_df.groupBy("signature").count()) == [
        (signature, 22) for signature in range(40)
    ]
