"""Reference implementations of the queries and jobs in plain DuckDB SQL.

The statements live in the `sql` directory of each package. They favour readability over performance,
and the tests compare the Spark results against them. A `{{name}}` placeholder expands to another
statement as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("tallyway.plans", "tallyway.jobs", "tallyway.streaming")


def sql_definition(name: str) -> str:
    """Return the SQL for `name` with placeholders expanded. It expects views named after the input tables."""
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{sql_definition(match[1])})",
                template,
            )
    raise KeyError(f"there is no SQL definition of {name}")
