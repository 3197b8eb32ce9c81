"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each package keeps these statements in its ``sql`` directory. They favor readability over performance and share no
code with the Spark plans; the tests compare the results of the two. They assume the default dates and model.

A statement references source tables by name. It may also depend on the statements listed in its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the names of all statements, including helper statements that are not named queries."""
    return sorted(_SQL_FILES)


def get_statement_sql(name: str) -> str:
    """Return the SQL for statement ``name``, with its dependencies included as CTEs."""
    return with_dependency_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependency_ctes(statement: str) -> str:
    """Return ``statement`` preceded by a CTE for each of its direct and transitive dependencies."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for name in uses_match[1].split(", ") if uses_match else ():
            if name not in dependencies:
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in {**dependencies, "result": statement}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"
