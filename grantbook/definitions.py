"""Reference SQL definitions of the queries, used to validate the Spark jobs against DuckDB.

Each definition lives in the ``sql`` directory next to the code it describes. It references input tables by name
and can reference other definitions as if they were tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_definition_names() -> list[str]:
    """Return the names accepted by :func:`build_definition_query`."""
    return list(_load_sql_files())


def build_definition_query(name: str) -> str:
    """Build a self-contained DuckDB query for the definition ``name``."""
    return prepend_definitions(f"SELECT * FROM {name}")


def prepend_definitions(query: str) -> str:
    """Prepend a CTE for each definition that ``query`` depends on, directly or transitively."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_sql_files() and name not in dependencies:
                collect_dependencies(_load_sql_files()[name])
                dependencies[name] = _load_sql_files()[name]

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM ({query})"
