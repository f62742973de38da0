"""Reference implementations of the queries in plain DuckDB SQL.

The ``.sql`` file next to each query's code defines its expected result as simply as possible,
without optimizing for scale. The tests compare the two. A file declares its dependencies with a
directive such as::

    -- uses: bronze_plant_ingest as plant_rows, plant_readings

``a as b`` substitutes file ``a`` for ``b`` in all dependencies listed after it.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by file stem."""
    return {
        path.stem: path for path in sorted(Path(__file__).parents[1].rglob("*.sql"))
    }


def build_sql_query(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a self-contained SQL statement that reads from views named after the raw tables.

    ``overrides`` maps dependency names to the SQL files that replace them.
    """
    sql_files = list_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(source: str, alias: str) -> None:
        if alias in ctes:
            return
        sql = sql_files[source].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.split()[0], dependency.split()[-1])
        ctes[alias] = sql

    for alias, source in {**(overrides or {}), name: name}.items():
        add_cte(source, alias)
    clauses = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
