"""Reference SQL definitions of the queries, used to validate their results with DuckDB on a small extract.

Each ``<name>.sql`` is stored next to the code it describes and may reference the input tables and other
definitions by name. The definitions favour clear correctness over scalability and assume the default settings.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def definition_names() -> set[str]:
    return set(_load_definitions())


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    """Return a definition's transitive dependency graph, mapping each name to its direct dependencies."""
    direct_deps = sorted(
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_definitions()[name]))
        & definition_names()
    )
    return {name: direct_deps} | {
        key: value
        for dep in direct_deps
        for key, value in _resolve_dependencies(dep).items()
    }


def definition_sql(name: str) -> str:
    """Return a definition as a single statement over the input tables, with its dependencies inlined as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_definitions()[cte_name]}\n)"
        for cte_name in TopologicalSorter(_resolve_dependencies(name)).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
