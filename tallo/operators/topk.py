"""Top-k rows per group that stays exact and spread out when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_by: list[str], order_by: list[Column], k: int,
                    rank_col: str = "rango", salt_buckets: int = 64, salt_on: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows of every group in ``order_by`` order, ranked 1..k.

    Rows are first ranked within (group, salt) slices, where the salt is a hash
    of ``salt_on`` columns; only the top ``k`` of each slice can be in the
    group's top ``k``, so the final ranking sees at most ``k × salt_buckets``
    rows per group however large the group is.  ``order_by`` must be a total
    order for the ranks to be deterministic.
    """
    salt_cols = salt_on or df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_by, "_salt").orderBy(*order_by)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_by).orderBy(*order_by)
    return pre.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order_by: list[Column], k: int, rank_col: str = "rango") -> DataFrame:
    """The first ``k`` rows overall: each partition keeps its own top ``k`` before one small merge."""
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
