"""Operators: functions from stored tables or captured responses to DataFrames.

``sql/`` holds, for many queries, a plain-SQL statement of what the query
returns, written for DuckDB over the stored tables registered as views under
their own names.  It states the result independently of the Spark plan and is
used to test the jobs.
"""

from __future__ import annotations

from importlib import resources


def result_statement(name: str) -> str:
    """The SQL statement of the named query's result (default parameters)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def result_statement_names() -> list[str]:
    """Names of the queries that have a SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
