"""Canonical spellings of coded text values such as order statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical(col: Column | str, canon: tuple[str, ...]) -> Column:
    """Trimmed value, replaced by the canonical spelling it equals ignoring case."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.trim(c))
    expr = None
    for value in canon:
        cond = key == F.lit(value.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.trim(c))


def status_is(col: Column | str, value: str) -> Column:
    """True when the trimmed value equals ``value`` ignoring case (false for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(F.trim(c)) == F.lit(value.lower()), F.lit(False))


def not_rejected(col: Column | str = "estado") -> Column:
    """Orders whose status is anything but rejected."""
    return ~status_is(col, "rechazado")
