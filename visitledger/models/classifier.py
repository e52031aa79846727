"""Logistic regression whose fitted model is an ordinary column expression."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

log = logging.getLogger(__name__)

# The weight, in examples, of the belief that no feature matters. It steadies fits on little data.
_PRIOR_EXAMPLES = 5.0


def fit_probability(
    examples: DataFrame, label: str, features: Sequence[str], most_passes: int = 1000
) -> Column:
    """Learn the probability of a boolean label, and return the expression that estimates it.

    Features are SQL expressions of any numeric or boolean type, in which null counts as 0. Rows with a null
    label are ignored. Unless both labels occur, the estimate is a constant. Scoring needs no model object
    and stays in generated code. The examples are read twice, so they should be staged.

    The fit runs until it converges. If ``most_passes`` do not suffice for that, it says so in a warning.
    """
    values = [f"coalesce(double({feature}), 0D)" for feature in features]
    labelled = examples.filter(f"{label} IS NOT NULL")
    total, positive = labelled.selectExpr("count(*)", f"count_if({label})").first()
    if positive in (0, total):
        return lit((positive + 1) / (total + 2))

    vectors = labelled.select(
        expr(f"double({label}) AS label"),
        array_to_vector(expr(f"array({', '.join(values)})")).alias("features"),
    )
    model = LogisticRegression(
        maxIter=most_passes, regParam=_PRIOR_EXAMPLES / total
    ).fit(vectors)
    if model.summary.totalIterations >= most_passes:
        log.warning(
            "The model of %s has not converged after %d passes", label, most_passes
        )
    # The weights are rounded, so that the order in which partitions were summed does not show in the result.
    terms = [
        f"{weight:.6f}D * {value}"
        for weight, value in zip(model.coefficients.toArray(), values)
    ]
    return expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")
