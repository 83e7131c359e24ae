"""Reference implementations of each result in DuckDB SQL over the published tables.

The statements are stored in the `sql` folder next to the corresponding PySpark code, and the tests
compare the two. A line such as `-- uses: area_rows, state_products` declares the other statements
that a statement reads as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile("^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def get_sql_definition(name: str) -> str:
    """Return the named SQL statement with all of its dependencies."""
    return prepend_dependencies(_load_statements()[name])


def prepend_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs, in topological order."""
    dependencies = dict.fromkeys(_resolve_dependencies(statement))
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> list[str]:
    names = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return [
        dep
        for name in names
        for dep in [*_resolve_dependencies(_load_statements()[name]), name]
    ]
