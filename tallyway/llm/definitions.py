"""Reference definitions of selected reports in plain DuckDB SQL, loaded from the `sql` directory."""

from __future__ import annotations

from importlib.resources import files


def sql_definition(name: str) -> str:
    """Load the SQL statement `name`. It expects views named after the input tables."""
    return (files("tallyway.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
