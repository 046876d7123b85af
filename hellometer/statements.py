"""Load the reference SQL (DuckDB dialect) that defines a query's expected result.

Each statement is stored in the ``sql`` folder of its query's package. It favours clarity over brevity and is
independent of the Spark plan, so tests can compare the two results.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import getfile
from pathlib import Path

SHARED_SQL_PATH = Path(__file__).with_name("shared_terms.sql")


def get_query_sql(query: Callable) -> str | None:
    """Return the query's reference SQL prefixed with the shared definitions, or None if it has no SQL equivalent."""
    path = Path(getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not path.exists():
        return None
    return f"{SHARED_SQL_PATH.read_text('utf-8')}SELECT * FROM (\n{path.read_text('utf-8')})"
