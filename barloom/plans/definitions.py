"""Reference queries in DuckDB SQL that the tests use to verify plan results.

Each file in ``sql/`` references input tables by name and declares its dependencies in a ``-- uses:`` line.
In that line, ``source as alias`` exposes the result of ``source`` to another file that reads ``alias``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether the plan ``name`` has a SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    """Load the SQL for ``name`` and its transitive dependencies, in topological order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = {}
    for line in _DEPENDENCY_PATTERN.findall(sql):
        for dependency in line.split(", "):
            source, _, alias = dependency.partition(" as ")
            dependencies |= _load_sql_with_dependencies(source) | (
                {alias: f"SELECT * FROM {source}"} if alias else {}
            )
    return dependencies | {name: sql}


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the plan ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
