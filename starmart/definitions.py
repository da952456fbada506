"""Reference definitions of the queries, written in plain DuckDB SQL over the raw tables.

Each package's `sql` directory has one file per result. The files favour clarity over speed, and the
tests validate the Spark jobs against them. One file may select from another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _add_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if name in _files() and name not in dependencies:
            dependency_sql = _files()[name].read_text(encoding="utf-8")
            _add_dependencies(dependency_sql, dependencies)
            dependencies[name] = dependency_sql


def expand_sql_dependencies(sql: str) -> str:
    """Return `sql` as a single statement, with every SQL file it depends on inlined as a CTE."""
    dependencies: dict[str, str] = {}
    _add_dependencies(sql, dependencies)
    ctes = ",\n".join(
        f"{name} AS (\n{dependency_sql})"
        for name, dependency_sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if dependencies else sql


def definition(name: str) -> str:
    """Return the named SQL file's query with its dependencies inlined."""
    return expand_sql_dependencies(_files()[name].read_text(encoding="utf-8"))
