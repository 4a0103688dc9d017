"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """Accept a column name or a Column."""
    return F.col(value) if isinstance(value, str) else value


def null_safe(predicate: Column) -> Column:
    """Turn a three-valued predicate into a two-valued one (null is false)."""
    return F.coalesce(predicate, F.lit(False))
