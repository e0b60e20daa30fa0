"""Reference implementations of the queries in plain DuckDB SQL over the same input tables.

These statements favour clarity over performance, and the tests compare the Spark queries against
them. In a SQL file, ``${name}`` expands to the statement in ``name.sql`` as a subquery, and
``${name(other)}`` expands to that statement with ``${input}`` bound to ``other``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\((\w+)\))?\}")


def render_sql(name: str, source: str = "hourly_series") -> str:
    """Render ``<name>.sql`` with all includes expanded and ``${input}`` bound to ``source``."""

    def expand_include(match: re.Match) -> str:
        include_name, bound_source = match.groups()
        if include_name == "input":
            return f"(\n{render_sql(source)})"
        return f"(\n{render_sql(include_name, bound_source or source)})"

    return _INCLUDE_PATTERN.sub(
        expand_include, files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )
