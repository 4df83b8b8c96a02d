"""The queries that SQL can state, written by brute force for DuckDB. The tests compare the two."""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    """The statement in ``sql/<name>.sql``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
