"""Independent DuckDB SQL implementations of the queries, used to validate their results.

Each query has a ``.sql`` file of the same name next to its code, which reads the data directory's
tables as views. A ``-- uses: a, b`` line includes the named CTEs from ``shared_sql``.
"""

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_SHARED_SQL_DIR = _ROOT / "shared_sql"


def _statement_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in sorted(_ROOT.glob("*/*.sql"))
        if path.parent != _SHARED_SQL_DIR
    }


def _resolve_shared_ctes(statement: str) -> dict[str, str]:
    """Recursively collect the shared CTEs that a statement uses, in dependency order."""
    ctes = {}
    for names in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in names.split(", "):
            sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes |= _resolve_shared_ctes(sql) | {name: sql}
    return ctes


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return list(_statement_files())


def equivalent_sql(query_name: str) -> str:
    """Return a self-contained SQL statement that produces the same rows as the named query."""
    statement = _statement_files()[query_name].read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_shared_ctes(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
