"""Parse free-text sizes such as '15-20', '40 / 60' or '0,25' into numeric bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"(\d+(?:[.,]\d+)?)"
RANGE_PATTERN = rf"^{_NUM} *[-/] *{_NUM}$"
SINGLE_PATTERN = rf"^{_NUM}$"


def _number(text: Column) -> Column:
    return F.regexp_replace(text, ",", ".").try_cast("double")


def size_bounds(col: Column | str) -> Column:
    """Struct(bajo double, alto double, tipo string) for a free-text size.

    tipo is 'range' (bajo <= alto as written), 'reversed' (written high first),
    'single', 'text' (any other non-empty text) or 'missing' (null or blank).
    """
    s = F.trim(F.col(col) if isinstance(col, str) else col)
    first = _number(F.regexp_extract(s, RANGE_PATTERN, 1))
    second = _number(F.regexp_extract(s, RANGE_PATTERN, 2))
    single = _number(F.regexp_extract(s, SINGLE_PATTERN, 1))
    is_range = s.rlike(RANGE_PATTERN)
    is_single = s.rlike(SINGLE_PATTERN)
    missing = s.isNull() | (s == F.lit(""))
    tipo = (
        F.when(missing, F.lit("missing"))
        .when(is_range & (first > second), F.lit("reversed"))
        .when(is_range, F.lit("range"))
        .when(is_single, F.lit("single"))
        .otherwise(F.lit("text"))
    )
    bajo = F.when(missing, None).when(is_range, F.least(first, second)).when(is_single, single)
    alto = F.when(missing, None).when(is_range, F.greatest(first, second)).when(is_single, single)
    return F.struct(bajo.alias("bajo"), alto.alias("alto"), tipo.alias("tipo"))
