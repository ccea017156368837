"""Reference SQL definitions of the queries, in DuckDB's dialect.

They document the queries and provide an independent check of their results; no job runs them. A
query's statement is in ``sql/<function name>.sql`` next to its module. It may use the tables in a
data folder and the views in ``shared_views.sql``. The views read the original deliveries unless
the statement begins with ``-- source: csv`` or ``-- source: latest``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def _read_sql_file(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8").strip()


def with_shared_views(statement: str) -> str:
    source_match = re.match(r"-- source: (\w+)", statement)
    source_sql = _read_sql_file(
        f"source_{source_match.group(1) if source_match else 'first'}"
    )
    return f"WITH\n{source_sql},\n{_read_sql_file('shared_views')}\nSELECT * FROM (\n{statement})"


def get_sql_definition(query: Callable) -> str | None:
    """Return a self-contained SQL statement for the query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )
