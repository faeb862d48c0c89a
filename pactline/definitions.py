"""Reference SQL definitions of the reports, used to validate results against a second engine.

Each ``.sql`` file is stored next to its report's code. The queries target DuckDB, read from views
named after the source tables, assume the default rules, and favor readability over scalability.
A ``-- uses: a, b`` line declares dependencies on other definitions.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement."""
    return with_definitions(_load_definitions()[name])


def with_definitions(sql: str) -> str:
    """Return the SQL statement with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_definitions()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the direct and transitive dependencies in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_definitions()[name]), name)
    )
    return list(dict.fromkeys(ordered_deps))
