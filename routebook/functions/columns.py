"""Helpers for referencing and aliasing columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, quoting it so that dots are literal. A Column is returned unchanged."""
    if isinstance(value, Column):
        return value
    return F.col("`" + value.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]
