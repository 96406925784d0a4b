"""Runnable queries of the warehouse.

Each function takes a SparkSession and the folder of the source tables and
returns a DataFrame. Reference SQL (DuckDB dialect, over the source tables as
views of the same names) sits beside the code as ``<query>.sql`` where a query's
result can be stated in SQL; ``reference_sql(name)`` returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None if it has none."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
