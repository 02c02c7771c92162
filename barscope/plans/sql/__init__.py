"""Reference implementations of the named queries in DuckDB SQL over the raw tables.

These statements favor clarity over scalability, and the tests compare Spark results against them.
In a SQL file, ``$name`` expands to the statement in ``name.sql`` as a subquery.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def statement(name: str) -> str:
    """Render ``<name>.sql`` with subqueries expanded. The SQL expects the raw tables as views."""
    sql = Template(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return sql.substitute(
        {ref: f"(\n{statement(ref)})" for ref in sql.get_identifiers()}
    )
