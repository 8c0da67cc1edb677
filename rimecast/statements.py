"""Reference DuckDB SQL statements for the jobs that produce exact results.

The statements live in the ``sql`` directories next to the jobs and favour clarity over speed; tests compare each job's
output with its statement. A statement can select from another by file name. A ``{{name}}`` placeholder inlines the
other statement as a subquery, re-evaluated against the input table names in scope there. Timestamps are in UTC.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_INLINE_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_sql_files() -> dict[str, str]:
    sql_files = [
        path
        for package in ("rimecast.plans", "rimecast.streaming")
        for path in (files(package) / "sql").iterdir()
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }


def has_statement(name: str) -> bool:
    """Return whether the named job has a reference SQL statement."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, including the statement's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return _INLINE_PLACEHOLDER_PATTERN.sub(
        lambda match: f"({build_statement(match[1])})",
        f"WITH {ctes}\nSELECT * FROM {name}",
    )


def _resolve_dependencies(name: str) -> list[str]:
    sources = [
        source
        for source in _TABLE_REFERENCE_PATTERN.findall(_load_sql_files()[name])
        if has_statement(source)
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dependency
                    for source in sources
                    for dependency in _resolve_dependencies(source)
                ),
                name,
            ]
        )
    )
