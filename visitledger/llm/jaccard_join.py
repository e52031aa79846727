"""Exact Jaccard self-join of documents on their word shingles, and near-duplicate clustering based on it.

Identical sets are deduplicated before the join. A set with more unique segments than the maximum allowed
distance cannot have a match, and is pruned after a single count. The remaining sets go through ``SegmentIndex``
and are then compared element by element. Shingles are identified by 64-bit hashes and sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    sort_array,
    xxhash64,
)

from visitledger.llm.batches import map_text_to_struct
from visitledger.llm.documents import row_key, unique_column_name, with_struct_fields
from visitledger.llm.segment_index import SegmentIndex
from visitledger.llm.shingles import SizeBands, iter_shingle_sets
from visitledger.operators.graphs import connected_components
from visitledger.operators.joins import LookupJoin, lookup_join
from visitledger.operators.sieve import BloomFilter
from visitledger.operators.staging import (
    stage,
    stage_with_metrics,
    stage_compactly,
    stage_and_clean_up,
)
from visitledger.sources.tables import create_empty_df

# Shingling holds about ten arrays with one entry per word, and larger slices do not make it faster.
_SLICE_BYTES = 1 << 20


def _build_set_profiles(
    docs: DataFrame, shingle_words: int, bands: SizeBands
) -> DataFrame:
    """Summarize each row's shingle set by its size, fingerprint and non-empty segment signatures."""

    def compute_profiles(texts: pa.Array) -> Iterator[tuple]:
        for shingles in iter_shingle_sets(texts, shingle_words):
            band_entries = []
            for band, distance, _ in bands.visits(len(shingles)):
                signatures, sizes = bands.signatures(shingles, band)
                band_entries.append(
                    (band, distance, signatures[sizes > 0].view(np.int64))
                )
            yield len(shingles), (
                xxhash.xxh3_128_digest(shingles) if band_entries else None
            ), *(list(zip(*band_entries)) or [[]] * 3)

    schema = """n_shingles bigint, fingerprint binary,
        bands array<int>, distances array<int>, signatures array<array<bigint>>"""
    keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    return stage(
        with_struct_fields(
            keyed_docs,
            map_text_to_struct(schema, lambda: compute_profiles, _SLICE_BYTES),
        ).drop("text")
    )


def _find_candidate_sets(profiles: DataFrame) -> DataFrame:
    """Return the sets that may have a match, each with a representative row and the bands to search."""
    owner = xxhash64("fingerprint", "band").alias("owner")
    unique_segment_counts = (
        profiles.select(
            "fingerprint",
            inline(arrays_zip("bands", "signatures")).alias("band", "signatures"),
        )
        .select(owner, "signatures")
        .select("owner", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("private"))
    )
    band_distances = inline(arrays_zip("bands", "distances")).alias("band", "distance")
    band_entries = (
        profiles.select("fingerprint", "row_key", band_distances)
        .groupBy(owner, "fingerprint", "band", "distance")
        .agg(F.min("row_key").alias("row_key"))
    )
    candidate_sets = (
        band_entries.join(unique_segment_counts, "owner", "left")
        .fillna(0, ["private"])
        .filter("private <= distance")
        .groupBy("fingerprint", "row_key")
        .agg(
            sort_array(collect_list("band")).alias("open_bands"),
            F.max("private").alias("private"),
        )
    )
    return stage_compactly(candidate_sets, profiles.count())


def _load_sets(
    docs: DataFrame, candidate_sets: DataFrame, shingle_words: int, bands: SizeBands
) -> DataFrame:
    """Load the candidates' full shingle sets in the schema that ``SegmentIndex`` expects."""

    def compute_sets(texts: pa.Array) -> Iterator[tuple]:
        for shingles in iter_shingle_sets(texts, shingle_words):
            band_entries = [
                (
                    band_offset,
                    band,
                    2 * bands.segments(band) - distance - 1,
                    bands.parity(shingles, band),
                )
                for band_offset, (band, _, distance) in enumerate(
                    bands.visits(len(shingles))
                )
            ]
            yield shingles.view(np.int64), band_entries

    schema = "shingles array<bigint>, visits array<struct<away: int, band: int, spare: int, parity: array<bigint>>>"
    prefiltered_docs = BloomFilter(candidate_sets, ["row_key"]).passed(
        docs.select(row_key().alias("row_key"), "text")
    )
    candidate_docs = prefiltered_docs.dropDuplicates(["row_key"]).join(
        candidate_sets, "row_key"
    )
    return with_struct_fields(
        candidate_docs, map_text_to_struct(schema, lambda: compute_sets, _SLICE_BYTES)
    ).selectExpr(
        "monotonically_increasing_id() AS node",
        "fingerprint",
        "bigint(size(shingles)) AS size",
        "shiftleft(private, 32) + hash(fingerprint) AS oddity",
        "shingles",
        "filter(visits, visit -> array_contains(open_bands, visit.band)) AS visits",
    )


class JaccardJoin:
    """A similarity self-join of a corpus. Construction scans the documents twice and materializes the index.

    A document's set holds the distinct shingles of ``shingle_words`` words from its entire ``text``, with A to Z
    lowercased and words split on ASCII whitespace. A shorter text yields one shingle. Two documents are linked
    if their Jaccard similarity is at least ``threshold``, compared using integer arithmetic.

    A null text or one without words has an empty set and no links. Rows with null or duplicate ids are treated
    like any other. Empty input gives empty results, and extra columns are ignored.
    """

    def __init__(self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        bands = SizeBands(self._threshold)
        self._profiles = _build_set_profiles(docs, shingle_words, bands)
        sets = _load_sets(
            docs, _find_candidate_sets(self._profiles), shingle_words, bands
        )
        self._sets, metrics = stage_with_metrics(sets, elements=F.sum("size"))
        self._elements = metrics.get("elements") or 0
        self._index = SegmentIndex(self._sets, self._elements, self._threshold)

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``row_key``, ``n_shingles`` and ``fingerprint`` (null for an empty set)."""
        return self._profiles.select("doc_id", "row_key", "n_shingles", "fingerprint")

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``fingerprint``, ``other_fingerprint``, ``similarity``.

        The output is quadratic in the number of mutual near-duplicates. To group documents, use ``components``.
        """
        empty_components = create_empty_df(
            self._sets.sparkSession, "node bigint, component bigint"
        )
        verified = self._verify(self._index.remaining_candidates(empty_components))
        return verified.selectExpr(
            "fingerprint", "other_fingerprint", "shared / together AS similarity"
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        pairs = stage_compactly(candidates, self._elements)
        node_filter = BloomFilter(
            pairs.selectExpr("explode(array(node, other)) AS node"), ["node"]
        )
        sets = node_filter.passed(self._sets.select("node", "fingerprint", "shingles"))
        other_sets = sets.toDF("other", "other_fingerprint", "other_shingles")
        joined = LookupJoin(pairs, ["other"], spread_by="node").join(
            pairs.join(sets, "node"), other_sets, "inner", measure=False
        )
        return (
            with_struct_fields(
                joined,
                expr(
                    "struct(bigint(size(array_intersect(shingles, other_shingles))) AS shared)"
                ),
            )
            .withColumn(
                "together", expr("size(shingles) - shared + size(other_shingles)")
            )
            .filter(
                f"{self._threshold.denominator} * shared >= {self._threshold.numerator} * together"
            )
        )

    def _pivot_links(self) -> DataFrame:
        """Return links that connect each set to all of its pivots that meet the similarity threshold.

        The number of pivots per set grows with cluster size. Each set is first compared with the pivot of the
        most posting lists it appears in, and then only with pivots not already linked to the same leader.
        """
        candidates = stage_compactly(self._index.pivot_candidates(), self._elements)
        top_candidates = candidates.groupBy("node").agg(
            expr("max_by(other, struct(lists, other)) AS other")
        )
        leader_links = stage_compactly(
            self._verify(top_candidates).select("node", "other"), self._elements
        )
        remaining_pairs = candidates.join(
            leader_links.toDF("node", "leader"), "node", "left"
        ).filter("NOT leader <=> other")
        cross_cluster_pairs = lookup_join(
            remaining_pairs,
            leader_links.toDF("other", "other_leader"),
            ["other"],
            measure=False,
        ).filter("coalesce(leader, node) <> coalesce(other_leader, other)")
        return leader_links.union(
            self._verify(cross_cluster_pairs.select("node", "other")).select(
                "node", "other"
            )
        )

    def _classes(self) -> DataFrame:
        """Return the connected ``component`` of each candidate ``fingerprint``.

        Pivot links cluster near-duplicates with linear work. Only pairs that span those clusters still need
        to be verified, since no other link could change a component.
        """
        pivot_clusters = connected_components(self._pivot_links(), self._elements)
        cross_cluster_links = self._verify(
            self._index.remaining_candidates(pivot_clusters)
        ).select("node", "other")
        components = connected_components(
            pivot_clusters.union(cross_cluster_links), self._elements
        )
        labelled_sets = self._sets.join(components, "node", "left")
        return labelled_sets.select(
            "fingerprint", coalesce("component", "node").alias("component")
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``row_key`` and ``n_shingles``, along with its connected component:

        - ``component_id``: the smallest ``doc_id`` in the component, null only if all its ids are null;
        - ``component_size``: the number of rows in the component, including this one;
        - ``first_row``: the ``row_key`` of the row with that id, taking the smallest key on ties.
        """
        first_row = expr(
            "min(struct(doc_id IS NULL AS anonymous, doc_id, row_key)) AS first"
        )
        members = self.members()
        non_empty_members = members.filter("n_shingles > 0")
        distinct_sets = non_empty_members.groupBy("fingerprint").agg(
            first_row, count("*").alias("rows")
        )
        labelled_sets = distinct_sets.join(self._classes(), "fingerprint", "left")
        sets = stage_compactly(
            labelled_sets.filter("rows > 1 OR component IS NOT NULL"), members.count()
        )
        linked_sets = sets.filter("component IS NOT NULL")
        component_stats = linked_sets.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("rows").alias("rows")
        )
        component_lookup = lookup_join(
            linked_sets.select("fingerprint", "component"),
            component_stats,
            ["component"],
            "inner",
        ).unionByName(sets.filter("component IS NULL"))
        return (
            lookup_join(
                non_empty_members, component_lookup, ["fingerprint"], measure=False
            )
            .unionByName(members.filter("n_shingles = 0"), allowMissingColumns=True)
            .selectExpr(
                "doc_id",
                "row_key",
                "n_shingles",
                "coalesce(first.doc_id, doc_id) AS component_id",
                "coalesce(rows, 1L) AS component_size",
                "coalesce(first.row_key, row_key) AS first_row",
            )
        )


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Compute ``JaccardJoin.components`` and delete the index once the result is materialized."""
    return stage_and_clean_up(
        docs.sparkSession,
        lambda: JaccardJoin(docs, shingle_words, threshold).components(),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ``doc_id`` in each component unchanged.

    Ties between rows with the same id and text are broken arbitrarily. Rows without words match nothing and
    are all kept. Only documents that may be in a duplicate group and may still be kept are shuffled.
    """
    key_col = unique_column_name(docs, "row_key")
    duplicates = near_duplicate_components(docs, shingle_words, threshold).filter(
        "component_size > 1"
    )
    duplicate_keys = stage(
        duplicates.groupBy(col("row_key").alias(key_col)).agg(
            expr("bool_or(row_key = first_row) AS stays")
        )
    )
    bloom_filter = BloomFilter(duplicate_keys, [key_col])
    keyed_docs = docs.withColumn(key_col, row_key())
    candidate_docs = stage(bloom_filter.passed(keyed_docs))
    retained_keys = stage(
        candidate_docs.select(key_col)
        .distinct()
        .join(duplicate_keys.filter("NOT stays"), key_col, "left_anti")
    )
    prefiltered_docs = BloomFilter(retained_keys, [key_col]).passed(candidate_docs)
    unique_docs = prefiltered_docs.join(
        duplicate_keys.select(key_col), key_col, "left_anti"
    )
    canonical_docs = prefiltered_docs.dropDuplicates([key_col]).join(
        duplicate_keys.filter("stays").select(key_col), key_col, "left_semi"
    )
    return (
        bloom_filter.stopped(keyed_docs)
        .unionByName(unique_docs)
        .unionByName(canonical_docs)
        .drop(key_col)
    )
