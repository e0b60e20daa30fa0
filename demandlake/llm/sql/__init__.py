"""DuckDB reference implementations of selected corpus queries, used in tests."""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the query in ``<name>.sql``, which expects views named after the input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
