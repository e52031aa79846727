"""A positional inverted index of a corpus, stored as a table and queried with joins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from visitledger.llm.text import ascii_lower, extract_cased_words, text_or_empty
from visitledger.operators.joins import lookup_join
from visitledger.operators.sieve import BloomFilter
from visitledger.operators.staging import stage, stage_compactly

# Postings are joined within blocks of 2 ** _BLOCK_BITS positions. This limits skew by bounding the rows
# per join key, regardless of term frequency or document length.
_BLOCK_BITS = 5

_MATCH_KEYS = ["phrase_id", "document", "start", "length"]
_BLOCK_JOIN_KEYS = ["document", "term", "block"]


def _match_nearest_postings(
    postings: DataFrame, probes: DataFrame, slop: int
) -> DataFrame:
    """Match each probe to its nearest posting within ``slop``, updating ``shift`` if that distance is larger."""
    return (
        probes.join(postings, _BLOCK_JOIN_KEYS)
        .withColumn("distance", expr("abs(position - start - offset)"))
        .filter(col("distance") <= slop)
        .groupBy(*_MATCH_KEYS, "offset")
        .agg(F.min(greatest("shift", "distance")).alias("shift"))
    )


def _build_probes(candidates: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """Build one probe row per candidate match, phrase term and block in which that term could occur."""
    first_block, last_block = (
        f"shiftright(start + offset + {delta}, {_BLOCK_BITS})"
        for delta in (-slop, slop)
    )
    candidate_terms = lookup_join(
        candidates, terms.select("phrase_id", "term", "offset"), ["phrase_id"], "inner"
    )
    return candidate_terms.withColumn(
        "block", expr(f"explode(sequence({first_block}, {last_block}))")
    )


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index with one posting (``term``, ``document``, ``position``) per word occurrence.

    ``term`` is the 64-bit hash of a word, ignoring ASCII case and punctuation. ``document`` is a surrogate key
    for the input row. Each document ends with a sentinel entry that has a null term and stores its ``doc_id``.
    To load a saved index, read the table from its path and pass it to the constructor.
    """

    entries: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PhraseIndex:
        """Index each full ``text`` and write the result to a new ``path``, or to scratch space by default.

        Each task sorts and writes the postings for its own partition. This avoids a shuffle and spreads the
        posting list of a frequent term across all files.
        """
        words = concat(extract_cased_words(text_or_empty()), array(lit(None)))
        keyed_docs = docs.select(
            "doc_id", "text", monotonically_increasing_id().alias("document")
        )
        # Lowercase each word separately because most words, unlike most full texts, are pure ASCII.
        entries = keyed_docs.select(
            "doc_id", "document", posexplode(words).alias("position", "word")
        ).select(
            when(isnotnull("word"), xxhash64(ascii_lower(col("word")))).alias("term"),
            "document",
            "position",
            when(isnull("word"), col("doc_id")).alias("doc_id"),
        )
        return cls(stage(entries.sortWithinPartitions("term"), path))

    def documents(self) -> DataFrame:
        """Return ``document``, ``doc_id`` and ``n_words`` for every indexed row."""
        return self.entries.filter("term IS NULL").selectExpr(
            "document", "doc_id", "bigint(position) AS n_words"
        )

    def _postings(self, terms: DataFrame) -> DataFrame:
        """Return the postings for the given terms. The result may include Bloom filter false positives."""
        postings = self.entries.filter("term IS NOT NULL").drop("doc_id")
        return (
            BloomFilter(terms, ["term"])
            .passed(postings)
            .withColumn("block", shiftright("position", _BLOCK_BITS))
        )

    def _rank_terms(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms by ascending frequency, dropping phrases with a term missing from the corpus."""
        exploded = phrases.selectExpr(
            "phrase_id", "size(words) AS length", "posexplode(words) AS (offset, word)"
        )
        terms = stage(exploded.withColumn("term", xxhash64("word")).drop("word"))
        frequencies = (
            self._postings(terms).groupBy("term").agg(count("*").alias("frequency"))
        )
        window = Window.partitionBy("phrase_id")
        ranked = lookup_join(terms, frequencies, ["term"], "inner").withColumns(
            {
                "rank": row_number().over(window.orderBy("frequency", "offset")),
                "known": count("*").over(window),
            }
        )
        return stage_compactly(
            ranked.filter("known = length").drop("known", "frequency"), terms.count()
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of the phrases, each given as a unique ``phrase_id`` and normalized ``words`` array.

        Candidate start positions are the postings of a phrase's rarest term minus that term's offset in the
        phrase. Intersecting them with the posting list of the second rarest term prunes most candidates, and
        the rest are checked against the posting lists of the remaining terms.

        Returns ``phrase_id``, ``document``, ``start``, ``length`` and ``shift``: the largest distance of any term
        from its expected position relative to the rarest term. It is 0 for an exact match and at most ``slop``.
        """
        terms = self._rank_terms(phrases)
        rarest = terms.filter("rank = 1")
        # One- and two-word phrases reuse their last-ranked term for the missing ranks.
        second = terms.filter("rank = least(2, length)")
        remaining = terms.filter("rank >= least(3, length)")

        anchors = lookup_join(
            stage(self._postings(rarest).drop("block")), rarest, ["term"], "inner"
        )
        starts = anchors.selectExpr(
            "phrase_id",
            "document",
            "position - offset AS start",
            "length",
            "0 AS shift",
        )
        candidates = stage(
            _match_nearest_postings(
                self._postings(second), _build_probes(starts, second, slop), slop
            ).drop("offset")
        )
        probes = _build_probes(candidates, remaining, slop)
        return (
            _match_nearest_postings(
                BloomFilter(probes, _BLOCK_JOIN_KEYS).passed(self._postings(remaining)),
                probes,
                slop,
            )
            .groupBy(*_MATCH_KEYS)
            .agg(F.max("shift").alias("shift"), count("*").alias("found"))
            .filter("found = greatest(length - 2, 1)")
            .drop("found")
        )
