"""Bidirectional as-of joins that match rows to the nearest candidates by date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    bool_or,
    col,
    desc,
    expr,
    inline,
    isnull,
    last,
    least,
    struct,
    when,
)

from visitledger.operators.joins import LookupJoin, lookup_join
from visitledger.operators.sieve import BloomFilter
from visitledger.operators.staging import stage


def join_nearest_by_day(
    probes: DataFrame, candidates: DataFrame, *, on: Sequence[str], day: str, pick: str
) -> DataFrame:
    """Join each probe row to the nearest candidate with the same keys, adding ``pick`` and ``days_apart``.

    The join is null-safe. Null distances rank last, and ties are broken by the smallest ``pick`` value.
    Unmatched probe rows get nulls.

    Both sides are first aggregated into one timeline with a row per key and day. This bounds each key's rows
    by its number of distinct days, and no probe row is compared with more than its two neighbours.
    """
    probe_days = probes.selectExpr(*on, day, "true AS _asked")
    candidate_days = candidates.select(*on, day, pick)
    timeline = (
        lookup_join(
            candidate_days,
            probes.select(*on).distinct(),
            on,
            "left_semi",
            nulls_match=True,
        )
        .unionByName(probe_days, allowMissingColumns=True)
        .groupBy(*on, day)
        .agg(F.min(pick).alias(pick), bool_or("_asked").alias("_asked"))
    )
    key_window = Window.partitionBy(*on)
    dated_candidate = expr(
        f"if({day} IS NULL OR {pick} IS NULL, NULL, struct({day} AS day, {pick} AS pick))"
    )
    neighbours = timeline.withColumns(
        {
            "_before": F.max(dated_candidate).over(key_window.orderBy(day)),
            "_after": F.min(dated_candidate).over(key_window.orderBy(desc(day))),
            "_any": F.min(pick).over(key_window),
        }
    )
    distance_exprs = [
        f"if({day} IS NULL OR {side} IS NULL, NULL, struct(abs(datediff({side}.day, {day})) AS gap, {side}.pick))"
        for side in ("_before", "_after")
    ]
    nearest_df = (
        neighbours.filter("_asked")
        .withColumn("_best", least(*map(expr, distance_exprs)))
        .selectExpr(
            *on, day, f"coalesce(_best.pick, _any) AS {pick}", "_best.gap AS days_apart"
        )
    )
    return lookup_join(probes, nearest_df, [*on, day], nulls_match=True)


def _build_timeline(
    probes: DataFrame, candidates: DataFrame, on: Sequence[str], day: str, pick: str
) -> DataFrame:
    """Aggregate probes and candidates to one row per key and day, partitioned by key.

    ``_least`` and ``_greatest`` hold the minimum and maximum ``pick``, and ``_asked`` flags days with a probe.
    Hot keys are pre-aggregated by day before repartitioning to limit skew. Other keys are shuffled only once.
    """

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        agg_exprs = (
            "min(_least) AS _least",
            "max(_greatest) AS _greatest",
            "bool_or(_asked) AS _asked",
        )
        return df.groupBy(*on, day).agg(*map(expr, agg_exprs))

    combined_df = candidates.selectExpr(
        *on, day, f"{pick} AS _least", f"{pick} AS _greatest"
    ).unionByName(
        probes.selectExpr(*on, day, "true AS _asked"), allowMissingColumns=True
    )
    is_hot = LookupJoin(combined_df, on).is_hot()
    return aggregate_by_day(
        combined_df.filter(~is_hot)
        .unionByName(aggregate_by_day(combined_df.filter(is_hot)))
        .repartition(*on)
    )


def _find_adjacent_days(
    probes: DataFrame, timeline: DataFrame, on: Sequence[str], day: str, pick: str
) -> DataFrame:
    """Return a row per probe for each of the same, previous and next days that have candidates.

    A day with one distinct ``pick`` is represented by that value. A day with several is represented by the
    group key ``_crowd``, a struct of the join keys and the day.
    """
    single_value = "if(_least = _greatest, _least, NULL)"
    multi_value_day = f"if(_least = _greatest, NULL, {day})"
    # The struct distinguishes a null date from a day with no candidates.
    current_day = expr(
        f"if(_least IS NULL, NULL, struct({single_value} AS {pick}, {multi_value_day} AS _day))"
    )
    preceding_window = Window.partitionBy(*on).rowsBetween(
        Window.unboundedPreceding, -1
    )
    adjacent_days = [
        last("_own", ignorenulls=True).over(preceding_window.orderBy(order))
        for order in (asc(day), desc(day))
    ]
    neighbours = timeline.withColumn("_own", current_day).withColumn(
        "_days", array_compact(array("_own", *adjacent_days))
    )
    probe_days = neighbours.filter("_asked AND size(_days) > 0").select(
        *on, day, "_days"
    )
    matched_df = lookup_join(
        probes, probe_days, [*on, day], "inner", nulls_match=True, measure=False
    )
    group_key = when(isnull(pick), struct(*on, "_day")).alias("_crowd")
    return matched_df.select("*", inline("_days")).select(
        *probes.columns, pick, group_key
    )


def _expand_candidate_groups(
    groups: DataFrame, candidates: DataFrame, on: Sequence[str], day: str, pick: str
) -> DataFrame:
    """Expand each ``_crowd`` group key to one row per distinct ``pick`` value."""
    keyed_candidates = candidates.select(
        struct(*on, col(day).alias("_day")).alias("_crowd"), pick
    )
    group_keys = stage(groups.select("_crowd").distinct())
    prefiltered_df = BloomFilter(group_keys, ["_crowd"]).passed(keyed_candidates)
    return stage(
        LookupJoin(keyed_candidates, ["_crowd"], spread_by=pick)
        .join(prefiltered_df, group_keys, "left_semi")
        .distinct()
    )


def _join_details(
    staged_df: DataFrame, details: DataFrame | None, on: list[str]
) -> DataFrame:
    """Join staged rows to optional details, Bloom-filtering the details to reduce the shuffle."""
    if details is None:
        return staged_df
    return staged_df.join(
        BloomFilter(staged_df, on, staged_df.count()).passed(details), on
    )


def join_neighbours_by_day(
    probes: DataFrame,
    candidates: DataFrame,
    *,
    on: Sequence[str],
    day: str,
    pick: str,
    askers: DataFrame | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """Join each probe row to every ``pick`` for its keys on the same day and the nearest earlier and later days.

    Unmatched probe rows are dropped. ``probes`` should be staged and have the same key types as ``candidates``.

    Days are selected from a timeline with one row per key and day, and their candidates are joined last.
    This spreads days with many candidates across tasks and avoids materializing or shuffling their pairs.

    Args:
        askers: Rows to return instead of the probes, joined on the probe columns other than ``on`` and ``day``.
            Each row matches a ``pick`` once if it is the only one on its day, and otherwise once per matching key.
        details: Additional columns to return for each ``pick``.
    """
    valid_candidates = candidates.select(*on, day, pick).dropna(subset=[*on, pick])
    prefiltered_df = stage(
        BloomFilter(probes, on, probes.count()).passed(valid_candidates)
    )
    matches = _find_adjacent_days(
        probes, _build_timeline(probes, prefiltered_df, on, day, pick), on, day, pick
    )
    id_columns = [name for name in probes.columns if name not in (*on, day)]
    matches = stage(
        matches
        if askers is None
        else matches.select(*id_columns, pick, "_crowd").distinct()
    )

    single_matches = matches.dropna(subset=pick).drop("_crowd")
    group_matches = matches.filter(isnull(pick)).drop(pick)
    single_results = _join_details(
        _join_details(single_matches, details, [pick]), askers, id_columns
    )
    group_members = _expand_candidate_groups(
        group_matches, prefiltered_df, on, day, pick
    )
    group_results = LookupJoin(group_members, ["_crowd"], spread_by=pick).join(
        _join_details(group_members, details, [pick]),
        _join_details(group_matches, askers, id_columns),
        "inner",
        measure=False,
    )
    return single_results.unionByName(group_results.drop("_crowd"))
