"""Load the DuckDB reference queries that define the jobs' expected output.

Each job with an exactly specified result has a ``.sql`` file named after it, next to its module.
These queries favour clarity over performance, and the tests compare job output against them. They
may use the relations defined in ``shared_relations.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_definition_sql(job: Callable) -> str | None:
    """Return a query over the input tables for the job's default result, or None if it has none."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return (
        with_shared_relations(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_relations(query: str) -> str:
    """Prepend the shared relation definitions to a query."""
    shared_sql = (files(__package__) / "shared_relations.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"
