"""Candidate generation for a set similarity join, using an index of segments and their 1-deletion neighborhoods.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
A ``visit`` is a (set, size band) pair. Its ID is ``2 * node``, plus one if the band is not the set's own. A posting
list is keyed by ``signature`` and ``whole``, which is true for full segments and false for 1-deletion variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from visitledger.llm.batches import iter_and_release_memory, spans
from visitledger.llm.shingles import SizeBands
from visitledger.operators.joins import get_shuffle_partitions
from visitledger.operators.sieve import BloomFilter
from visitledger.operators.staging import stage, stage_compactly

_POSTING_LIST_KEYS = ["signature", "whole"]
_MEMBER_COLUMNS = ["visit", "node", "component", "searches"]

# Approximate number of set elements that a Python worker turns into postings at a time.
_ELEMENTS_PER_SLICE = 250_000

# Longer posting lists are probed in blocks of about this many sets. The block count is capped at the task count.
_SETS_PER_BLOCK = 256


def _postings(visits: DataFrame, bands: SizeBands, full_segments: bool) -> DataFrame:
    """Return the signatures of each visit's full segments, or of all their 1-deletion variants."""

    def compute_set_postings(
        shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        signatures, sizes = bands.signatures(shingles, band)
        segments = np.arange(len(sizes), dtype=np.int32)
        return (
            (segments, signatures)
            if full_segments
            else (segments.repeat(sizes), signatures.repeat(sizes) - shingles)
        )

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_and_release_memory(batches):
            for span in spans(
                batch["shingles"].value_lengths().to_numpy(), _ELEMENTS_PER_SLICE
            ):
                chunk = batch[span]
                shingle_sets = (
                    shingles.values.to_numpy().view(np.uint64)
                    for shingles in chunk["shingles"]
                )
                segments, signatures = zip(
                    *map(compute_set_postings, shingle_sets, chunk["band"].to_pylist())
                )
                counts = list(map(len, segments))
                visit_columns = {
                    name: chunk[name].to_numpy().repeat(counts)
                    for name in ("visit", "oddity")
                }
                posting_columns = {
                    "segment": np.concatenate(segments),
                    "signature": np.concatenate(signatures).view(np.int64),
                }
                yield pa.record_batch(visit_columns | posting_columns)

    schema = "visit bigint, oddity bigint, segment int, signature bigint"
    postings = visits.select("visit", "oddity", "band", "shingles").mapInArrow(
        generate_postings, schema
    )
    return postings.withColumn("whole", lit(full_segments))


def _build_lookups(postings: DataFrame, elements: int) -> DataFrame:
    """Return the posting lists each segment could probe, with the number of other sets in each list as ``cost``.

    For each segment, ``step`` 1 finds sets whose segment matches exactly, and step 2 finds sets whose segment has
    one element more or fewer. A list's ``pivot`` is its most typical set (lowest ``oddity``).
    """

    def build_list_aggs(condition: str, prefix: str) -> list[Column]:
        is_indexed = f"visit % 2 = 0 AND {condition}"
        return [
            expr(f"count_if({is_indexed}) AS {prefix}_sets"),
            expr(
                f"min_by(visit DIV 2, if({is_indexed}, oddity, NULL)) AS {prefix}_pivot"
            ),
        ]

    aggs = [*build_list_aggs("whole", "whole"), *build_list_aggs("NOT whole", "cut")]
    signature_stats = postings.groupBy("signature").agg(*aggs, count("*").alias("n"))
    shared_signatures = stage_compactly(
        signature_stats.filter("n > 1").drop("n"), elements
    )
    steps_sql = """stack(2,
        if(whole, 1, 2), true, whole_sets - int(whole AND visit % 2 = 0), whole_pivot,
        2, false, if(whole, cut_sets, 0L), cut_pivot) AS (step, whole, cost, pivot)"""
    return (
        postings.join(shared_signatures, "signature")
        .selectExpr("visit", "segment", "signature", steps_sql)
        .filter("cost > 0")
    )


def _select_cheapest_lookups(lookups: DataFrame, visits: DataFrame) -> DataFrame:
    """Select the posting lists that each visit probes.

    If a set can differ from a match in at most d elements, d + 1 probe steps are guaranteed to find that match.
    With two steps per segment, a visit can therefore skip its ``spare`` most expensive steps. Step 2 is only
    valid together with step 1, so it is never assigned a lower cost.
    """
    segment_costs = (
        lookups.repartition("visit")
        .groupBy("visit", "segment")
        .agg(
            expr("sum(if(step = 1, cost, 0)) AS first_cost"),
            expr("sum(if(step = 2, cost, 0)) AS second_cost"),
            collect_list(struct("step", *_POSTING_LIST_KEYS, "pivot")).alias("lists"),
        )
    )
    step_costs = segment_costs.selectExpr(
        "visit",
        "segment",
        "lists",
        "stack(2, 1, first_cost, 2, greatest(first_cost, second_cost)) AS (taken, price)",
    )
    cost_desc_window = Window.partitionBy("visit").orderBy(
        desc("price"), "segment", desc("taken")
    )
    return (
        step_costs.withColumn("turn", row_number().over(cost_desc_window))
        .join(visits.select("visit", "spare"), "visit")
        .filter("turn > spare")
        .select("visit", "taken", inline("lists"))
        .filter("step = taken")
        .select("visit", *_POSTING_LIST_KEYS, "pivot")
    )


def _find_mixed_lists(members: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return lists with cross-component pairs, each with its ``commonest`` component and count of those ``pairs``."""
    return (
        members.groupBy(*key_columns, "component")
        .agg(count("*").alias("sets"), count_if("searches").alias("searchers"))
        .groupBy(*key_columns)
        .agg(
            expr("max(struct(sets, component, searchers)) AS crowd"),
            expr("sum(searchers) AS searching"),
            expr("sum(sets - searchers) AS indexed"),
        )
        .withColumns(
            {
                "commonest": col("crowd.component"),
                "outsiders": expr("searching + indexed - crowd.sets"),
                "pairs": expr(
                    "searching * indexed - crowd.searchers * (crowd.sets - crowd.searchers)"
                ),
            }
        )
        .filter("pairs > 0")
        .drop("crowd")
    )


def pool_posting_lists(
    members: DataFrame, visit_bands: DataFrame, elements: int
) -> DataFrame:
    """Return members of mixed lists with each list's ``commonest`` component and ``searching``/``indexed`` counts.

    A large cluster of near-duplicates is paired with the same external sets in dozens of lists. Lists with the same
    dominant component and a similar number of sets outside it are therefore merged into one list per band, whenever
    that reduces the number of candidate pairs. Two sets that shared a list before merging still share one.

    Args:
        members: Staged DataFrame with a row for each set that probes a list (``searches``) or is indexed in it.
        visit_bands: The ``band`` of each ``visit``.
    """
    pool_id = expr("xxhash64(commonest, int(log(16, outsiders)))")
    mixed_lists = stage_compactly(
        _find_mixed_lists(members, _POSTING_LIST_KEYS).withColumn("pool", pool_id),
        elements,
    )
    pool_members = (
        members.join(mixed_lists, _POSTING_LIST_KEYS)
        .select("pool", *_MEMBER_COLUMNS)
        .distinct()
        .join(visit_bands, "visit")
    )
    merged_members = stage_compactly(
        pool_members.selectExpr(
            "pool",
            *_MEMBER_COLUMNS,
            "xxhash64(pool, band) AS signature",
            "true AS whole",
        ),
        elements,
    )
    merged_lists = _find_mixed_lists(
        merged_members, ["pool", *_POSTING_LIST_KEYS]
    ).withColumn("merged", lit(True))
    pairs_saved = F.sum(expr("if(merged, -pairs, pairs)")).over(
        Window.partitionBy("pool")
    )
    all_lists = (
        mixed_lists.withColumn("merged", lit(False))
        .unionByName(merged_lists)
        .withColumn("saved", pairs_saved)
    )
    selected_lists = all_lists.filter("merged = (saved > 0)").select(
        *_POSTING_LIST_KEYS, "commonest", "searching", "indexed"
    )
    return stage_compactly(
        members.unionByName(merged_members.drop("pool")).join(
            selected_lists, _POSTING_LIST_KEYS
        ),
        elements,
    )


def assign_join_blocks(
    probe_side: DataFrame, index_side: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of the join with ``outsiders_only`` and ``block``, so each pair joins in exactly one block.

    Pairs within a list's dominant (``commonest``) component never join. Each of its sets goes to a single block and
    only the other sets are replicated to all blocks, so the row count grows linearly with the dominant component
    and no block holds a large share of it.
    """

    def explode_blocks(single_block_condition: str) -> Column:
        num_blocks_sql = "if(outsiders_only, search_blocks, index_blocks)"
        return expr(
            f"explode(if({single_block_condition}, array(pmod(hash(node), {num_blocks_sql})), sequence(0, {num_blocks_sql} - 1)))"
        )

    probe_side = probe_side.withColumn("outsiders_only", expr("component = commonest"))
    index_side = index_side.withColumn(
        "outsiders_only",
        expr("explode(array_distinct(array(false, component <> commonest)))"),
    )
    return (
        probe_side.withColumn("block", explode_blocks("outsiders_only")),
        index_side.withColumn("block", explode_blocks("NOT outsiders_only")),
    )


class SegmentIndex:
    """Inverted index of set segments, with the cheapest posting lists that each set must probe.

    Args:
        shingle_sets: DataFrame with ``node``, ``size``, ``shingles``, ``oddity`` and ``visits``, an array of
            structs with ``away``, ``band``, ``spare`` and ``parity``.
        elements: Total number of elements across all sets, used to size the index files.
    """

    def __init__(self, shingle_sets: DataFrame, elements: int, threshold: Fraction):
        self._elements = elements
        self._threshold = threshold
        self._visits = shingle_sets.select("*", inline("visits")).withColumn(
            "visit", expr("2 * node + away")
        )
        full_postings, deletion_postings = (
            _postings(self._visits, SizeBands(threshold), full_segments)
            for full_segments in (True, False)
        )
        full_postings = stage(full_postings)
        # 1-deletion variants are only ever compared with full segments.
        matched_deletions = deletion_postings.join(
            full_postings.select("signature"), "signature", "left_semi"
        )
        self._postings = full_postings.unionByName(
            stage_compactly(matched_deletions, elements)
        )
        self._searches = stage_compactly(
            _select_cheapest_lookups(
                _build_lookups(self._postings, elements), self._visits
            ),
            elements,
        )

    def pivot_candidates(self) -> DataFrame:
        """Pair each set (``node``) with the pivot (``other``) of every posting list it probes.

        ``lists`` is the number of lists probed by the set that have this pivot.
        """
        pairs = self._searches.selectExpr(
            "visit DIV 2 AS node", "pivot AS other"
        ).filter("node <> other")
        return pairs.groupBy("node", "other").agg(count("*").alias("lists"))

    def _in_mixed_lists(self, components: DataFrame) -> DataFrame:
        """Return the sets that probe or are indexed in a multi-component list, with the list's dominant component."""
        probe_side = self._searches.select(
            "visit", *_POSTING_LIST_KEYS, lit(True).alias("searches")
        )
        index_side = BloomFilter(self._searches, _POSTING_LIST_KEYS).passed(
            self._postings.filter("visit % 2 = 0")
        )
        members = stage_compactly(
            probe_side.unionByName(
                index_side.select(
                    "visit", *_POSTING_LIST_KEYS, lit(False).alias("searches")
                )
            )
            .withColumn("node", expr("visit DIV 2"))
            .join(components, "node", "left")
            .withColumn("component", coalesce("component", "node")),
            self._elements,
        )
        block_counts = {
            name: expr(
                f"int(least(ceil({count_column} / {_SETS_PER_BLOCK}), {get_shuffle_partitions(members)}))"
            )
            for name, count_column in (
                ("index_blocks", "indexed"),
                ("search_blocks", "searching"),
            )
        }
        return pool_posting_lists(
            members, self._visits.select("visit", "band"), self._elements
        ).withColumns(block_counts)

    def remaining_candidates(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs (``node``, ``other``) that are not already in the same component.

        Sets in a list's dominant component are compared only with sets outside it, which avoids a self-join of
        large near-duplicate clusters. Size and parity bitmap filters prune most other pairs during the join.

        Args:
            components: Mapping of ``node`` to ``component``. A set without a row uses its node as its component.
        """
        members = self._in_mixed_lists(components)
        sketches = self._visits.select("visit", "size", "parity")
        probe_side, index_side = assign_join_blocks(
            members.filter("searches").join(sketches, "visit"),
            members.filter("NOT searches").join(sketches, "visit"),
        )
        join_keys = [*_POSTING_LIST_KEYS, "outsiders_only", "block"]
        payload = struct("node", "component", "size", "parity")
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        hamming_distance = "aggregate(zip_with(a.parity, b.parity, (x, y) -> bit_count(x ^ y)), 0L, (n, bits) -> n + bits)"
        is_candidate = f"""a.component <> b.component
            AND (b.size < a.size OR b.size = a.size AND b.node < a.node) AND {denominator} * b.size >= {numerator} * a.size
            AND {denominator + numerator} * {hamming_distance} <= {denominator - numerator} * (a.size + b.size)"""
        pairs = probe_side.select(*join_keys, payload.alias("a")).join(
            index_side.select(*join_keys, payload.alias("b")), join_keys
        )
        return (
            pairs.filter(is_candidate)
            .selectExpr("a.node AS node", "b.node AS other")
            .distinct()
        )
