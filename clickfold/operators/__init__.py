"""Report operators: lazy ``DataFrame -> DataFrame`` functions over the event log and job log.

Each module groups one family of reports. SQL files in the ``sql`` folders state
the same result for DuckDB over tables registered under their own names
(``web_events``, ``web_events_intraday``, ``query_jobs``); tests run both and
compare. :func:`check_sql` loads one by report name.
"""

from __future__ import annotations

from importlib import resources


SQL_PACKAGES = ("clickfold.operators", "clickfold.plans", "clickfold.streaming")


def _sql_file(name: str):
    for package in SQL_PACKAGES:
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            return path
    return None


def check_sql(name: str) -> str:
    """DuckDB SQL that states what report ``name`` returns, for differential tests."""
    path = _sql_file(name)
    if path is None:
        raise KeyError(name)
    return path.read_text()


def has_check_sql(name: str) -> bool:
    return _sql_file(name) is not None
