"""Helpers for referencing columns and selecting one row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when


def quoted(name: str) -> str:
    """Quote a column name as a Spark identifier, since spreadsheet headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    return col(quoted(name))


def sortable_struct(
    sort_cols: Sequence[str], payload_cols: Sequence[str] = ()
) -> Column:
    """Build a struct that sorts by ``sort_cols`` with nulls last, then by ``payload_cols``.

    Taking its ``min`` selects one whole row per group. This allows partial aggregation before the shuffle,
    regardless of group size, and also works on streaming DataFrames.
    """
    sort_keys = [
        f"{quoted(name)} IS NULL AS _null_{index}, {quoted(name)}"
        for index, name in enumerate(sort_cols)
    ]
    return F.expr(f"struct({', '.join([*sort_keys, *map(quoted, payload_cols)])})")


def struct_field_paths(struct_col: str, field_names: Sequence[str]) -> list[str]:
    """Return the paths for selecting struct fields as top-level columns."""
    return [f"{struct_col}.{quoted(name)}" for name in field_names]


def with_pushdown_barrier(**expressions: Column) -> Column:
    """Build a select expression that adds expensive columns without re-evaluating them in later filters.

    Predicate pushdown copies a column's expression into every filter on it, but stops at ``inline``.
    """
    return inline(
        array(struct(*(expr.alias(name) for name, expr in expressions.items())))
    )


def condition_labels(**conditions: Column) -> Column:
    """Return an array with each condition's name if it is true and null otherwise, in argument order."""
    return array(*(when(condition, name) for name, condition in conditions.items()))
