"""DuckDB SQL reference implementations of the queries, used to verify their results independently.

Each ``sql/<name>.sql`` file contains one SELECT. A ``-- uses: a, b`` line declares the other SQL
files it depends on and references as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists. Approximate queries and most models have none."""
    return name in _load_sql_files()


def get_statement(name: str) -> str:
    """Return the named SELECT with all its dependencies included as CTEs."""
    return prepend_ctes(_load_sql_files()[name])


def prepend_ctes(query: str) -> str:
    """Prepend a query's transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if name not in dependencies:
                collect_dependencies(_load_sql_files()[name])
                dependencies[name] = _load_sql_files()[name]

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in {**dependencies, "result": query}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"
