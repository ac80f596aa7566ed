"""Reference SQL definitions of the queries, in the DuckDB dialect.

The definitions live in each package's ``sql`` directory. They favour clarity over scalability,
and serve as documentation and as an independent check of the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# CTEs available to any statement, in dependency order: each may reference those before it.
_SHARED_CTES = (
    "ad_records",
    "ad_clicks",
    "actions",
    "timed_actions",
    "session_actions",
    "selected_actions",
    "usable_conditions",
    "condition_actions",
    "user_profiles",
)


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8").strip()


def with_shared_ctes(statement: str) -> str:
    """Prefix ``statement`` with the shared CTEs it depends on."""
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b(FROM|JOIN) {name}\b", " ".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS (\n{_read_sql(name)}\n)")
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"


def load_sql_definition(name: str) -> str:
    """Return a query's self-contained SQL, expanding ``{other}`` placeholders into subqueries."""
    statement = re.sub(
        r"(?<=\s)\{([a-z_]+)\}",
        lambda match: f"({load_sql_definition(match[1])})",
        _read_sql(name),
    )
    return with_shared_ctes(statement)
