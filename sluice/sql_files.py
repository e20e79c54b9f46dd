"""Plain-SQL statements of what some queries return, shipped as ``.sql`` files.

They are written for DuckDB over the landed tables registered as views under
their own names, and live beside the query code; tests run them next to the
Spark job and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def read_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside ``package`` (for example ``sluice.plans``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def compose_sql(package: str, name: str, views: dict[str, str]) -> str:
    """``<name>.sql`` with each named relation defined by another file as a CTE.

    ``views`` maps a relation the statement reads (``curated``) to the file
    that computes it (``curated_trips``).
    """
    ctes = ",\n".join(f"{view} AS (\n{read_sql(package, source)}\n)" for view, source in views.items())
    return f"WITH {ctes}\n{read_sql(package, name)}"
