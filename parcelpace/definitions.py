"""Reference SQL definitions of the queries under the default settings.

Each package stores them in its ``sql`` directory, in DuckDB's dialect. They are written for
clarity rather than scale, and the tests compare the Spark results against them. A
``-- uses: a, b`` line declares the other definitions that a statement reads as tables.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def _text(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _parse_dependencies(sql: str) -> list[str]:
    return [
        name
        for line in re.findall(r"^-- uses: (.+)$", sql, re.M)
        for name in line.split(", ")
    ]


def inline_dependencies(sql: str) -> str:
    """Prepend all transitive dependencies as CTEs, so ``sql`` needs only the source tables."""
    graph, pending = {}, _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        graph[name] = _parse_dependencies(_text(name))
        pending += graph[name]
    ctes = [
        f"{name} AS (\n{_text(name)})"
        for name in TopologicalSorter(graph).static_order()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def has_definition(name: str) -> bool:
    """Check whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load a query's SQL definition with its dependencies inlined."""
    return inline_dependencies(_text(name))
