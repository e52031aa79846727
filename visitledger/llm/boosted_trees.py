"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, posexplode

from visitledger.operators.staging import stage_with_metrics


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``damping`` is the L2 penalty on leaf values; a split's gain must exceed ``min_gain``."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    damping: float = 1.0
    min_gain: float = 1.0
    max_step: float = 4.0


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model, stored as SQL terms that sum to the log odds: the prior followed by one term per tree."""

    terms: tuple[str, ...]

    def probability(self) -> Column:
        return expr(f"1 / (1 + exp(-({' + '.join(self.terms)})))")


def _tree_to_sql(splits: dict[int, str], leaves: dict[int, str], node: int = 1) -> str:
    """Render a tree as nested SQL ``if`` expressions. Node n has children 2n (condition true) and 2n + 1 (otherwise)."""
    if node not in splits:
        return leaves.get(node, str(node))
    return f"if({splits[node]}, {_tree_to_sql(splits, leaves, 2 * node)}, {_tree_to_sql(splits, leaves, 2 * node + 1)})"


def _compute_histograms(
    weighted_examples: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    node_expr: str,
) -> list[tuple]:
    """Return the summed negative gradients and Hessians of the loss, grouped and sorted by node, feature and value.

    The sums use decimals so that the trees do not depend on row order.
    """
    scored = weighted_examples.withColumn("_chance", model.probability()).selectExpr(
        f"{node_expr} AS node",
        "CAST(_positives - _rows * _chance AS decimal(28, 9)) AS slope",
        "CAST(_rows * _chance * (1 - _chance) AS decimal(28, 9)) AS curvature",
        f"array({', '.join(features)}) AS features",
    )
    exploded = scored.select("*", posexplode("features").alias("feature", "value"))
    grouped = exploded.groupBy("node", "feature", "value")
    return sorted(
        grouped.agg(
            F.sum("slope").cast("double"), F.sum("curvature").cast("double")
        ).collect()
    )


def _find_best_split(
    histograms: list[tuple], params: BoostingParams
) -> tuple[int, int, list[tuple[float, float]]] | None:
    """Return a node's best split as (feature index, threshold, child sums), or None. Ties go to the first candidate."""

    def leaf_score(gradient: float, hessian: float) -> float:
        return gradient * gradient / (hessian + params.damping)

    best_split, best_gain = None, params.min_gain
    for feature, rows in groupby(histograms, key=lambda row: row[1]):
        _, _, values, gradients, hessians = zip(*rows)
        for split_idx in range(1, len(values)):
            child_sums = [
                (sum(gradients[side]), sum(hessians[side]))
                for side in (slice(split_idx), slice(split_idx, None))
            ]
            gain = (
                leaf_score(*child_sums[0])
                + leaf_score(*child_sums[1])
                - leaf_score(sum(gradients), sum(hessians))
            )
            if gain > best_gain:
                best_split = (
                    feature,
                    (values[split_idx - 1] + values[split_idx]) // 2,
                    child_sums,
                )
                best_gain = gain
    return best_split


def _grow_tree(
    weighted_examples: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    params: BoostingParams,
) -> str | None:
    """Grow the next tree one level per pass and return it as SQL, or None if no split exceeds ``min_gain``."""
    splits, leaves = {}, {}
    for level in range(params.depth):
        prev_split_count = len(splits)
        for node, rows in groupby(
            _compute_histograms(
                weighted_examples, features, model, _tree_to_sql(splits, {})
            ),
            key=lambda row: row[0],
        ):
            if node >= 1 << level and (split := _find_best_split(list(rows), params)):
                feature, threshold, child_sums = split
                splits[node] = f"{features[feature]} <= {threshold}"
                for child, (gradient, hessian) in enumerate(child_sums, start=2 * node):
                    step = max(
                        -params.max_step,
                        min(params.max_step, gradient / (hessian + params.damping)),
                    )
                    leaves[child] = f"{params.learning_rate * step:.9f}D"
        if len(splits) == prev_split_count:
            break
    return _tree_to_sql(splits, leaves) if splits else None


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a model on all examples using Newton steps on the logistic loss.

    Features must be non-null, low-cardinality integers, since their histograms are collected to the driver
    for every node. Examples with identical features are aggregated first. With no examples, the model predicts 0.5.
    """
    aggregated = examples.groupBy(*features).agg(
        count(label).alias("_rows"), count_if(label).alias("_positives")
    )
    weighted_examples, totals = stage_with_metrics(
        aggregated, examples=F.sum("_rows"), positives=F.sum("_positives")
    )
    example_count = totals["examples"] or 0
    positive_count = totals["positives"] or 0
    model = BoostedTrees(
        (
            f"{math.log((positive_count + 1) / (example_count - positive_count + 1)):.9f}D",
        )
    )
    while len(model.terms) <= params.trees and (
        tree := _grow_tree(weighted_examples, features, model, params)
    ):
        model = BoostedTrees((*model.terms, tree))
    return model
