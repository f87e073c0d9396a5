"""Reference SQL that defines the expected results of the built-in queries.

A query `name` may have a `sql/name.sql` file next to its module. The statements target DuckDB and
favour clarity over performance. Tests compare the Spark implementations against them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS = Path(__file__).with_name("sql")
_VIEW_ORDER = ("text", "star", "report", "feed", "check")


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for `query` over the input tables, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return (
        with_shared_views(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_shared_views(statement: str) -> str:
    """Prepend the shared views, such as the star schema tables, to `statement` as CTEs."""
    view_paths = (_SHARED_VIEWS / f"{name}_views.sql" for name in _VIEW_ORDER)
    views = ",\n".join(path.read_text(encoding="utf-8").rstrip() for path in view_paths)
    return f"WITH\n{views}\nSELECT * FROM (\n{statement.rstrip()}\n)"
