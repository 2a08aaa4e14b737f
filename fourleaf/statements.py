"""Independent DuckDB SQL reference queries that the tests use to validate job output.

Each query is stored in the `sql` directory next to its job. A first line of `-- uses: a, b` makes the
queries `a` and `b` available as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    """Add the query and its transitive dependencies to `sql_by_name`, dependencies first."""
    if name in sql_by_name:
        return
    (path,) = Path(__file__).parent.glob(f"**/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        header, _, sql = sql.partition("\n")
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            _collect_dependencies(dependency.strip(), sql_by_name)
    sql_by_name[name] = sql


def build_statement(name: str) -> str:
    """Build a self-contained query that reads from views named after the input tables."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
