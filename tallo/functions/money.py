"""Money arithmetic kept in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result type of summed amounts: wide enough for any total of decimal(15,2) values.
SUM_TYPE = "decimal(38,2)"


def line_amount(quantity: str = "cantidad", price: str = "precio_unidad") -> Column:
    """Amount of an order line: quantity times the price charged on the line."""
    return F.col(quantity) * F.col(price)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column, typed decimal(38,2); 0 for an empty group."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)


def as_money(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0)).cast(SUM_TYPE)
