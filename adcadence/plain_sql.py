"""Reference SQL for each job whose result can be specified exactly.

The ``sql`` folder next to a job's code holds one DuckDB query per result, written for clarity
rather than speed. Tests run these queries on the same tables and compare the results. A
``-- uses: a, b`` directive makes other statements available as CTEs. An ``-- include: a`` directive
inlines a statement, so its table references resolve in the enclosing scope.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"^-- include: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    paths = sorted(Path(__file__).parent.rglob("sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_standalone_sql(name: str) -> str:
    """Return a statement with all dependencies included, so it reads only the input tables."""
    ctes = [
        f"{dep} AS (\n{_expand_includes(dep)})" for dep in _resolve_dependencies(name)
    ]
    if not ctes:
        return _expand_includes(name)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_expand_includes(name)})"


def _expand_includes(name: str) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: build_standalone_sql(match[1]), statements()[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            item for dep in direct_deps for item in [*_resolve_dependencies(dep), dep]
        )
    )
