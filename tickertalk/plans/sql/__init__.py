"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

The statements favour readability over scalability and are meant for small datasets. Tests compare query results
against them. A `{{name}}` placeholder expands to the statement in `shared/name.sql`.
"""

import re
from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the SQL for a query with all placeholders expanded."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: get_statement(f"shared/{match[1]}"), template
    )


def get_statements() -> dict[str, str]:
    """Return all available reference SQL statements, keyed by query name."""
    names = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return {name: get_statement(name) for name in sorted(names)}
