"""Match each unrostered sender to the rostered worker whose patients they appear to have taken over.

Senders and workers are compared only on shared patient phones. A phone reported by many of both is a hot key
and is not expanded into pairs. Instead, each person's hot phones are sorted from least to most frequent. Two
people have no overlap before their rarest shared phone, so at each phone only the distinct suffixes starting
there (hashed in the ``tail`` column) are compared: one pair at the most frequent phone, at most four at the next.
Suffixes too short to equal a sender's best overlap are pruned. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    xxhash64,
)

from visitledger.functions.identity import phone_key
from visitledger.operators.joins import lookup_join
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme


def _find_hot_phones(edges: DataFrame, hot_key_threshold: int) -> DataFrame:
    return (
        edges.groupBy("phone_key")
        .agg(
            count_if("rostered").alias("workers"),
            expr("count_if(NOT rostered) AS strangers"),
        )
        .filter(f"least(workers, strangers) >= {hot_key_threshold}")
        .select("phone_key", "workers")
    )


def _count_shared_phones(edges: DataFrame) -> DataFrame:
    """Count shared phones for each pair of unrostered sender and worker that has any."""
    unrostered = edges.filter("NOT rostered").select("phone_key", "payment_phone")
    workers = edges.filter("rostered").selectExpr(
        "phone_key", "payment_phone AS worker"
    )
    return (
        lookup_join(workers, unrostered, ["phone_key"], "inner")
        .groupBy("payment_phone", "worker")
        .agg(count("*").alias("shared"))
    )


def _filter_phones_used_by_worker(phones: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Keep rows where the ``worker`` has reported the hot ``phone_key``."""
    worker_phones = suffixes.filter("rostered").selectExpr(
        "payment_phone AS worker", "phone_key"
    )
    return lookup_join(phones, worker_phones, ["worker", "phone_key"], "left_semi")


def _match_by_non_hot_phones(
    non_hot_edges: DataFrame, suffixes: DataFrame
) -> DataFrame:
    """Find each unrostered sender's best match among workers sharing a non-hot phone, counting hot phones too."""
    pairs = stage(_count_shared_phones(non_hot_edges))
    phones = lookup_join(
        pairs, suffixes.select("payment_phone", "phone_key"), ["payment_phone"], "inner"
    )
    hot_matches = _filter_phones_used_by_worker(phones, suffixes).selectExpr(
        "payment_phone", "worker", "1L AS shared"
    )
    return _best(
        pairs.unionByName(hot_matches)
        .groupBy("payment_phone", "worker")
        .agg(F.sum("shared").alias("shared"))
    )


def _match_by_hot_phones(candidates: DataFrame, suffixes: DataFrame) -> DataFrame:
    """For each candidate sender suffix, find the best match among workers who reported its first phone."""

    def deduplicate(df: DataFrame) -> DataFrame:
        """Keep one row per suffix, using the lowest ``payment_phone`` since that worker would win any tie."""
        return df.groupBy("phone_key", "tail", "length").agg(
            F.min("payment_phone").alias("payment_phone")
        )

    workers = deduplicate(suffixes.filter("rostered")).selectExpr(
        "phone_key", "payment_phone AS worker"
    )
    pairs = stage(
        lookup_join(
            stage(deduplicate(candidates)), workers, ["phone_key"], "inner"
        ).drop("phone_key")
    )
    ranked_phones = suffixes.selectExpr("payment_phone", "phone_key", "length AS place")
    phones = lookup_join(pairs, ranked_phones, ["payment_phone"], "inner").filter(
        "place <= length"
    )
    scores = (
        _filter_phones_used_by_worker(phones, suffixes)
        .groupBy("tail", "worker")
        .agg(count("*").alias("shared"))
    )
    return lookup_join(
        candidates.select("payment_phone", "tail"),
        _best(scores, "tail"),
        ["tail"],
        "inner",
    ).drop("tail")


def _find_candidate_pairs(edges: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Return sender-worker pairs that include each unrostered sender's best match with its full ``shared`` count."""
    hot_phones = stage(_find_hot_phones(edges, hot_key_threshold))
    if hot_phones.isEmpty():
        return _count_shared_phones(edges)

    flagged_edges = stage(lookup_join(edges, hot_phones, ["phone_key"]))
    frequency_window = Window.partitionBy("payment_phone").orderBy(
        desc("workers"), "phone_key"
    )
    suffix_columns = {
        "tail": bit_xor(xxhash64("phone_key")).over(frequency_window),
        "length": row_number().over(frequency_window),
    }
    suffixes = stage(
        flagged_edges.filter("workers IS NOT NULL").withColumns(suffix_columns)
    )
    initial_matches = stage(
        _match_by_non_hot_phones(flagged_edges.filter("workers IS NULL"), suffixes)
    )
    candidates = lookup_join(
        suffixes.filter("NOT rostered"),
        initial_matches.drop("worker"),
        ["payment_phone"],
    )
    return initial_matches.unionByName(
        _match_by_hot_phones(
            candidates.filter("length >= coalesce(shared, 0)"), suffixes
        )
    )


def _best(overlaps: DataFrame, key: str = "payment_phone") -> DataFrame:
    """Return the worker with the most shared phones per key, breaking ties by lowest worker number."""
    best = overlaps.groupBy(key).agg(
        expr("min(struct(-shared AS fewer, worker, shared)) AS best")
    )
    return best.select(key, "best.worker", "best.shared")


def match_senders_to_workers(
    reports: DataFrame, hot_key_threshold: int = 32
) -> DataFrame:
    """Return each unrostered sender's activity and the rostered worker who shares the most patient phones.

    Args:
        hot_key_threshold: Minimum number of both unrostered senders and workers for a phone to be treated as a
            hot key. Does not affect the result.
    """
    usage = stage(
        reports.filter("payment_phone IS NOT NULL")
        .groupBy(
            "payment_phone",
            "rostered",
            phone_key(col("patient_phone")).alias("phone_key"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("report_time").alias("first"),
            F.max("report_time").alias("last"),
        )
    )
    edges = usage.select("payment_phone", "rostered", "phone_key").dropna()
    return (
        usage.filter("NOT rostered")
        .groupBy("payment_phone")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .join(
            _best(_find_candidate_pairs(edges, hot_key_threshold)),
            "payment_phone",
            "left",
        )
        .withColumnsRenamed({"worker": "likely_worker", "shared": "shared_phones"})
        .fillna({"shared_phones": 0})
    )


def unrostered_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unpaid, unrostered senders with the worker who likely made an unrecorded switch to that number."""
    return match_senders_to_workers(Programme(spark, data_dir).reports(patients=True))
