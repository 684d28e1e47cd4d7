"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark results.

Each package's ``sql/<name>.sql`` file is a single SELECT over the snapshot tables. Its first line may declare
dependencies on other statements as ``-- uses: a, b``. The Spark jobs do not depend on these files.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def load_statements() -> dict[str, str]:
    """Return all SQL statements by name, with their dependencies resolved."""
    return {name: with_dependencies(sql) for name, sql in _read_sql_files().items()}


def with_dependencies(statement: str) -> str:
    """Prepend the statement's transitive dependencies as common table expressions (CTEs)."""
    sql_by_name, ctes = _read_sql_files(), {}

    def add_dependencies(sql: str) -> None:
        first_line = sql.partition("\n")[0]
        for name in (
            first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
            if sql.startswith(_DEPENDENCY_PREFIX)
            else []
        ):
            add_dependencies(sql_by_name[name])
            ctes[name] = f"{name} AS (\n{sql_by_name[name]})"

    add_dependencies(statement)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
