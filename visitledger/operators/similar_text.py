"""Exact edit-distance matching using equi-joins on signatures to avoid all-pairs comparison within a block."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    length,
    levenshtein,
    rank,
    when,
    xxhash64,
)

from visitledger.functions.columns import with_pushdown_barrier
from visitledger.operators.joins import LookupJoin, get_shuffle_partitions
from visitledger.operators.staging import stage, stage_with_metrics

_NUM_SEGMENTS = 5


def build_single_edit_edges(
    df: DataFrame, *, node: str, block: str, text: str
) -> DataFrame:
    """Build a sparse edge list with the same connected components as linking all one-edit pairs in a block.

    Strings must be distinct within a block. Each is indexed by itself and by every single-character deletion
    variant. If a variant is itself an input string, the others that share it are one insertion away from it.
    Strings that share a variant and deletion position are one substitution apart. In both cases, one edge per
    node to a hub replaces the pairwise edges. A variant has at most one string per position and character.
    """
    variant_expr = f"concat(left({text}, place - 1), substr({text}, place + 1))"
    # Two hashes give 128 bits, making collisions negligible while still sorting as fast as plain numbers.
    variants = df.selectExpr(
        "*", f"explode(sequence(0, length({text}))) AS place"
    ).selectExpr(
        node,
        "place",
        f"xxhash64({block}, {variant_expr}) AS high",
        f"xxhash64({variant_expr}, {block}) AS low",
    )
    variant_window = Window.partitionBy("high", "low").orderBy("place")
    exact_match_node = first(when(col("place") == 0, col(node))).over(variant_window)
    min_node_at_position = F.min(node).over(variant_window.rangeBetween(0, 0))
    edges = variants.select(
        node, coalesce(exact_match_node, min_node_at_position).alias("hub")
    )
    return edges.filter(col(node) != col("hub"))


def _enumerate_masks(
    num_edits: int, max_length_delta: int
) -> list[tuple[int, int, int, int]]:
    """List all masks of ``num_edits`` segments whose absolute length deltas sum to at most ``max_length_delta``.

    Each mask holds two segment indices and their deltas. For one edit, the second segment is empty and past the end.
    """
    return [
        (*(*segments, _NUM_SEGMENTS)[:2], *(*length_deltas, 0)[:2])
        for segments in combinations(range(_NUM_SEGMENTS), num_edits)
        for length_deltas in product(
            range(-max_length_delta, max_length_delta + 1), repeat=num_edits
        )
        if sum(map(abs, length_deltas)) <= max_length_delta
    ]


def _refine_signatures(
    df: DataFrame, masks: list[tuple[int, int, int, int]]
) -> DataFrame:
    """For each mask, hash the unmasked segments of ``rest`` into ``signature`` and keep the masked ones in ``rest``.

    Segment boundaries are based on the target string's length: the length of ``rest`` minus the length deltas.
    """
    start_i, end_i, start_j, end_j = (
        f"int(size * least({boundary}, {_NUM_SEGMENTS}) DIV {_NUM_SEGMENTS})"
        for boundary in ("i", "i + 1", "j", "j + 1")
    )
    prefix = f"left(rest, {start_i})"
    first_masked = f"substr(rest, {start_i} + 1, {end_i} - {start_i} + grow_i)"
    middle = f"substr(rest, {end_i} + grow_i + 1, {start_j} - {end_i})"
    second_masked = (
        f"substr(rest, {start_j} + grow_i + 1, {end_j} - {start_j} + grow_j)"
    )
    suffix = f"right(rest, size - {end_j})"
    mask_structs = ", ".join(f"struct{mask}" for mask in masks)
    return (
        # Fix the partition count, since AQE would size partitions by the row count before the fan-out.
        df.repartition(get_shuffle_partitions(df), *df.columns)
        .distinct()
        .selectExpr("*", f"inline(array({mask_structs})) AS (i, j, grow_i, grow_j)")
        .withColumn("size", expr("length(rest) - grow_i - grow_j"))
        .withColumns(
            {
                "signature": expr(
                    f"xxhash64(signature, size, i, j, {prefix}, {middle}, {suffix})"
                ),
                "rest": expr(f"concat({first_masked}, {second_masked})"),
            }
        )
        .select(df.columns)
    )


@dataclass(frozen=True)
class EditDistanceJoin:
    """Similarity join that matches probe strings to reference strings with the same blocking key.

    Two edits affect at most two of a string's five segments, so the other segments must match exactly. This
    extends the partition filter of Li et al., "Pass-Join" (2011). The number of signatures is independent
    of string length. The probe side generates more signatures and should be the smaller input.

    Attributes:
        crowd: Skew threshold. When more reference strings than this share a signature (e.g. numbered names),
            their masked segments are split again before pairs are generated. Does not affect the result.
    """

    block: Sequence[str]
    probe_text: str
    known_text: str
    crowd: int = 500

    def within(
        self, probes: DataFrame, reference_df: DataFrame, max_edits: int
    ) -> DataFrame:
        """Return distinct string pairs at most ``max_edits`` (1 or 2) edits apart, with their ``distance``."""
        probe_sigs, reference_sigs, pair_dfs = (
            self._unsplit(probes, self.probe_text),
            self._unsplit(reference_df, self.known_text),
            [],
        )
        while True:
            probe_sigs, reference_sigs = _refine_signatures(
                probe_sigs, _enumerate_masks(max_edits, max_edits)
            ), _refine_signatures(reference_sigs, _enumerate_masks(max_edits, 0))
            signature_counts = (
                reference_sigs.filter(length("rest") > max_edits)
                .groupBy("signature")
                .count()
            )
            hot_sigs, metrics = stage_with_metrics(
                signature_counts.filter(col("count") > self.crowd), any=count("*")
            )
            if not metrics["any"]:
                break
            signature_join = LookupJoin(reference_sigs, ["signature"])
            pair_dfs.append(
                self._pair(
                    probe_sigs,
                    signature_join.join(reference_sigs, hot_sigs, "left_anti"),
                )
            )
            probe_sigs, reference_sigs = (
                stage(signature_join.join(side, hot_sigs, "left_semi"))
                for side in (probe_sigs, reference_sigs)
            )

        text_columns = (self.probe_text, self.known_text)
        candidates = reduce(
            DataFrame.unionByName, pair_dfs, self._pair(probe_sigs, reference_sigs)
        )
        scored_pairs = candidates.select(
            *self.block,
            *text_columns,
            with_pushdown_barrier(distance=levenshtein(*text_columns, max_edits)),
        )
        return scored_pairs.filter("distance >= 0").distinct()

    def closest(self, probes: DataFrame, reference_df: DataFrame) -> DataFrame:
        """Return the reference strings with the smallest edit distance to each probe, up to a distance of two."""
        probe_keys = [*self.block, self.probe_text]
        near_matches = stage(self.within(probes, reference_df, 1))
        unmatched_df = (
            probes.select(*probe_keys)
            .distinct()
            .join(near_matches.select(*probe_keys).distinct(), probe_keys, "left_anti")
        )
        # A string has a limited number of neighbours within one edit, which bounds the window partition size.
        distance_rank = rank().over(Window.partitionBy(*probe_keys).orderBy("distance"))
        best_matches = (
            near_matches.withColumn("place", distance_rank)
            .filter("place = 1")
            .drop("place")
        )
        return best_matches.unionByName(self.within(unmatched_df, reference_df, 2))

    def _unsplit(self, df: DataFrame, text_col: str) -> DataFrame:
        non_null_df = df.select(*self.block, text_col).dropna()
        return non_null_df.withColumns(
            {"signature": xxhash64(*self.block), "rest": col(text_col)}
        )

    def _pair(self, probe_sigs: DataFrame, reference_sigs: DataFrame) -> DataFrame:
        # Force a sort-merge join: size estimates ignore the signature fan-out, so neither side is safe to broadcast.
        return probe_sigs.drop("rest").join(
            reference_sigs.drop("rest").hint("merge"), ["signature", *self.block]
        )
