"""Reference SQL, in DuckDB's dialect, that defines the expected query results.

The SQL favors clarity over performance, and the tests validate the queries against it. Each file
is stored next to its query and declares the shared CTEs it depends on as ``-- uses: STEP, STEP``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PLANS_DIR = files(__package__)
_SHARED_STEPS_DIR = _PLANS_DIR / "shared_steps"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Traversable]:
    query_dirs = (
        entry
        for entry in _PLANS_DIR.iterdir()
        if entry.is_dir() and entry.name != _SHARED_STEPS_DIR.name
    )
    entries = (entry for query_dir in query_dirs for entry in query_dir.iterdir())
    return {e.name.removesuffix(".sql"): e for e in entries if e.name.endswith(".sql")}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_find_sql_files())


def get_query_sql(query_name: str) -> str:
    """Return the full SQL for ``query_name``. It expects views named after the input tables."""
    return prepend_shared_steps(
        _find_sql_files()[query_name].read_text(encoding="utf-8")
    )


def prepend_shared_steps(sql: str) -> str:
    """Prepend the shared steps that ``sql`` depends on, directly or transitively, as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql_text: str) -> None:
        for name in (
            name
            for line in _USES_PATTERN.findall(sql_text)
            for name in line.split(", ")
        ):
            cte_sql = (_SHARED_STEPS_DIR / f"{name}.sql").read_text(encoding="utf-8")
            resolve_dependencies(cte_sql)
            ctes.setdefault(name, cte_sql)

    resolve_dependencies(sql)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\n{sql}" if ctes else sql
