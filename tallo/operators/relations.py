"""Generic relationship operators driven by table specs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import TableSpec


def widen(tables: dict[str, DataFrame], specs: list[TableSpec] | tuple[TableSpec, ...], root: str,
          include: list[str]) -> DataFrame:
    """Widen ``root`` along its foreign keys to the parent tables named in ``include``.

    Parent columns are prefixed with '<parent>__'.  A parent reached through
    a required key is an inner join; from the first nullable key on, joins
    are left joins, so the result keeps one row per root row whose required
    parents exist.  Self references are not followed.
    """
    by_name = {s.name: s for s in specs}

    def walk(table: str, df: DataFrame, prefix: str, optional: bool) -> DataFrame:
        for fk in by_name[table].parent_keys:
            if fk.parent not in include:
                continue
            parent = tables[fk.parent]
            p_prefix = f"{fk.parent}__"
            renamed = parent.select(*[F.col(c).alias(p_prefix + c) for c in parent.columns])
            left_optional = optional or by_name[table].column(fk.column).nullable
            df = df.join(renamed, df[prefix + fk.column] == renamed[p_prefix + fk.parent_key],
                         "left" if left_optional else "inner")
            df = walk(fk.parent, df, p_prefix, left_optional)
        return df

    return walk(root, tables[root], "", False)
