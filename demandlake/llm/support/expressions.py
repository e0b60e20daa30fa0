"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    lit,
    transform,
    try_element_at,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Otherwise the optimizer may inline the column into a lambda and recompute it per array element.
    """
    return transform(array(value), func)[0]


def map_lookup(key: Column, mapping: Mapping, default) -> Column:
    """Look up ``key`` in a small Python mapping, falling back to ``default``."""
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(map_col, key), lit(default))
