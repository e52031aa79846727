"""Mixes data sources using weights that change over the course of training.

A source's schedule is an array of weights at evenly spaced points from the start of training to the end,
linearly interpolated. Its integral determines the source's total word count, and the integral up to a point
determines the cumulative word count at that point. A document's position is the training progress at which
the cumulative count reaches that document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    element_at,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    shiftright,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from visitledger.functions.columns import quoted_col
from visitledger.llm.text import NON_WHITESPACE_PATTERN, text_or_empty
from visitledger.operators.joins import null_safe_join, get_shuffle_partitions
from visitledger.operators.ordered import add_row_numbers
from visitledger.operators.staging import stage, stage_with_metrics


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the documents' sources, sorted by code point with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), "turn", order=[asc_nulls_last("source")]
    )
    choices = lit([[float(weight) for weight in schedule] for schedule in schedules])
    return sources.select(
        "source",
        choices[((col("turn") - 1) % len(schedules)).cast("int")].alias("schedule"),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute each source's ``knots``, cumulative ``areas`` (with unit knot spacing) and mean ``weight``."""
    return (
        schedules.filter("size(schedule) > 0")
        .groupBy("source")
        .agg(
            expr(
                "transform(max(schedule), weight -> greatest(double(weight), 0D)) AS given"
            )
        )
        .selectExpr(
            "source", "if(size(given) = 1, concat(given, given), given) AS knots"
        )
        .withColumn(
            "areas",
            expr(
                """aggregate(sequence(1, size(knots) - 1), array(0D),
                    (so_far, knot) -> array_append(so_far, so_far[knot - 1] + (knots[knot - 1] + knots[knot]) / 2))"""
            ),
        )
        .withColumn("weight", expr("element_at(areas, -1) / (size(knots) - 1)"))
    )


def _set_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its limit."""
    sources, totals = stage_with_metrics(sources, words=F.sum("source_size"))
    budget = volume * (totals["words"] or 0)
    limit = col("source_size").cast("double") * max_epochs
    weight = coalesce("weight", lit(0.0))
    words_per_weight = 0.0
    while True:
        is_capped = limit <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, limit)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(limit, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _training_progress_at(words: Column) -> Column:
    """Return the fraction of training at which a source's cumulative word count reaches ``words``."""
    areas, knots = col("areas"), col("knots")
    area = words / col("target") * element_at(areas, -1)
    interval = (
        least(
            size(F.filter(areas, lambda knot_area: knot_area <= area)), size(areas) - 1
        )
        - 1
    )
    remainder = area - areas[interval]
    weight = knots[interval]
    slope = knots[interval + 1] - knots[interval]
    # Solve weight * x + slope * x^2 / 2 = remainder, using the form that also holds for a zero slope.
    fraction = try_divide(
        2 * remainder,
        weight + sqrt(greatest(weight * weight + 2 * slope * remainder, lit(0.0))),
    )
    return (interval + coalesce(fraction, lit(0.0))) / (size(areas) - 1)


def _exclusive_running_sum(value_col: str, within: str, order: str) -> Column:
    preceding_rows = (
        Window.partitionBy(within)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_rows), lit(0))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is used in training.

    Each source is cycled through in a seeded random order until its target is met to within half a document.
    Documents are never truncated. Running totals are computed over slices of that order, so no task holds
    an entire source. Adds these columns, replacing any with the same name:

    - ``size`` and ``source_size``: the word counts of the document and of its source;
    - ``target``: the source's target word count;
    - ``taken``: the number of words sampled from the document, including repeats;
    - ``positions``: the training progress, from 0 to 1, at each use of the document.

    Every input row is preserved, including duplicates and rows with a null id, and empty input gives empty
    output. A null source is treated like any other. Null texts, texts without words and sources without a
    schedule are not sampled. Null and negative weights count as 0. If a source has several schedules, the
    greatest one is used.

    Args:
        schedules: DataFrame with ``source`` and ``schedule`` columns.
        volume: Word count of the mix as a multiple of the corpus word count.
        max_epochs: Maximum number of times a document may be used.
    """
    slice_bits = (4 * get_shuffle_partitions(docs)).bit_length()
    input_aliases = {name: f"column_{index}" for index, name in enumerate(docs.columns)}
    hashed_docs = docs.select(
        *(quoted_col(name).alias(alias) for name, alias in input_aliases.items()),
        "source",
        regexp_count(text_or_empty(), lit(NON_WHITESPACE_PATTERN))
        .cast("bigint")
        .alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("slice", shiftright("draw", 64 - slice_bits))
    slices = stage(
        hashed_docs.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    )
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    sources = _set_targets(
        null_safe_join(sizes, _integrate_schedules(schedules), ["source"], "left"),
        volume,
        max_epochs,
    )

    # A single string key is never null and has the same type on both sides, so the join and window share a shuffle.
    join_key = concat_ws("/", "slice", "source")
    offsets = slices.withColumn(
        "slice_start",
        _exclusive_running_sum("slice_size", within="source", order="slice"),
    )
    slice_metadata = (
        null_safe_join(offsets, sources, ["source"], "inner")
        .withColumn("cell", join_key)
        .drop("source", "slice")
    )
    with_offsets = hashed_docs.withColumn("cell", join_key).withColumn(
        "start", _exclusive_running_sum("size", within="cell", order="draw")
    )
    midpoints_sql = f"transform(sequence(0, {max_epochs - 1}), e -> e * source_size + slice_start + start + size / 2)"
    midpoints = expr(f"filter({midpoints_sql}, middle -> size > 0 AND middle < target)")
    plan = with_offsets.join(slice_metadata, "cell").withColumn(
        "positions", transform(midpoints, _training_progress_at)
    )
    added_cols = ["size", "source_size", "target", "taken", "positions"]
    passthrough_cols = [
        col(alias).alias(name)
        for name, alias in input_aliases.items()
        if name.lower() not in added_cols
    ]
    return plan.withColumn("taken", col("size") * size("positions")).select(
        *passthrough_cols, *added_cols
    )


def build_training_order(plan: DataFrame, *, keep_unused: bool = False) -> DataFrame:
    """Return one row per document use, with its ``epoch`` and ``position``, globally sorted by position and id.

    Once written, reading the files in name order gives the training order. Unused documents, if kept, come last.
    """
    explode_fn = posexplode_outer if keep_unused else posexplode
    exploded = plan.drop("epoch", "position").select(
        "*", explode_fn("positions").alias("epoch", "position")
    )
    return exploded.drop("positions").orderBy(
        asc_nulls_last("position"), "doc_id", "source"
    )
