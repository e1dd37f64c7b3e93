"""Reference SQL for query results, written for DuckDB over views named after the dataset's tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

TRIP_ROWS_SQL_PATH = Path(__file__).with_name("trip_rows.sql")


def sql_file(query_fn: Callable) -> Path:
    """Return the path of the SQL file named after ``query_fn``, next to its module. The file may not exist."""
    return Path(inspect.getfile(query_fn)).with_name(f"{query_fn.__name__}.sql")


def with_trip_rows(query: str) -> str:
    """Make the staged and fact rows of ``trip_rows.sql`` available to ``query``."""
    return f"{TRIP_ROWS_SQL_PATH.read_text()}SELECT * FROM (\n{query}\n)"


def read_sql_definition(query_fn: Callable) -> str:
    return with_trip_rows(sql_file(query_fn).read_text())
