"""Independent reference queries in plain DuckDB SQL over the input tables. Tests compare job output against them.

``sql/<job>.sql``, next to a job's module, is that job's reference query, and ``sql/steps`` holds shared subqueries.
A first line of ``-- uses: a, b`` makes other statements or steps available as common table expressions (CTEs).
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_DEPENDENCY_PREFIX = "-- uses:"


def load_statements() -> dict[str, str]:
    """Load every job's SQL statement, including its dependencies."""
    return {
        path.stem: load_statement(path.stem)
        for path in sorted(_SQL_DIR.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load one job's SQL statement, with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    ctes = {}
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            ctes |= _resolve_dependencies(dependency.strip())
    return ctes | {name: sql}
