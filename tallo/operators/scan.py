"""Ordered scans: row numbers, running sums and previous values per group.

A plain ``Window.partitionBy(group).orderBy(...)`` puts each group in one task,
so a group holding a third of all rows would be sorted by a single core, and
a window without ``partitionBy`` runs entirely in one task.  ``ordered_scan``
instead range-partitions on (group, order), so a large group spreads over many
partitions, and computes each value in two parts:

1. a window over (group, partition): the position, running sum and previous
   value inside one partition's slice of the group;
2. a carry for the slice: rows, sums and last value of the same group in all
   earlier partitions.  Only the first group of a partition can have one, so
   the carry table has at most one row per partition and is broadcast.

The partitioned rows are checkpointed first, because range bounds are sampled
and would not be stable across the two passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_scan(
    df: DataFrame,
    order_by: list[str],
    group_by: list[str] | tuple[str, ...] = (),
    sums: list[str] | tuple[str, ...] = (),
    previous: list[str] | tuple[str, ...] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_n`` (1-based position in the group), ``<s>_acc`` and ``<p>_prev``.

    ``order_by`` must order rows totally within each group except between
    rows that are interchangeable.  ``<s>_acc`` is the running sum of ``s`` up
    to and including the row; ``<p>_prev`` is ``p`` of the previous row of the
    group (null for the first).  Row count and columns of ``df`` are kept.
    """
    group_by = list(group_by)
    order_by = list(order_by) + ["_tie"]
    keys = group_by + order_by
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The random tiebreaker lets range partitioning split even a group of identical rows.
    ranged = df.withColumn("_tie", F.rand(7)).repartitionByRange(parts, *keys)
    if not (group_by or sums or previous):
        return _numbered(ranged.sortWithinPartitions(*keys), df.columns)
    ranged = materialize(ranged.withColumn("_pid", F.spark_partition_id()))

    local_w = Window.partitionBy(*group_by, "_pid").orderBy(*order_by)
    running_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_ln", F.row_number().over(local_w))
    for s in sums:
        local = local.withColumn(f"_l_{s}", F.sum(s).over(running_w))
    for p in previous:
        local = local.withColumn(f"_lp_{p}", F.lag(p).over(local_w))

    order_struct = F.struct(*[F.col(c) for c in order_by])
    slice_aggs = [F.count(F.lit(1)).alias("_cnt")]
    slice_aggs += [F.sum(s).alias(f"_tot_{s}") for s in sums]
    slice_aggs += [F.max_by(F.col(p), order_struct).alias(f"_last_{p}") for p in previous]
    slices = ranged.groupBy(*group_by, "_pid").agg(*slice_aggs)

    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum("_cnt").over(before).alias("_c_cnt")]
    carry_cols += [F.sum(f"_tot_{s}").over(before).alias(f"_c_{s}") for s in sums]
    carry_cols += [F.lag(f"_last_{p}").over(Window.partitionBy(*group_by).orderBy("_pid")).alias(f"_c_{p}")
                   for p in previous]
    carry = slices.select(*group_by, "_pid", *carry_cols).where(F.col("_c_cnt").isNotNull())

    cond = [local["_pid"] == carry["_pid"]]
    cond += [local[g].eqNullSafe(carry[g]) for g in group_by]
    joined = local.join(F.broadcast(carry), reduce(lambda a, b: a & b, cond), "left")

    out = [local[c] for c in df.columns]
    out.append((local["_ln"] + F.coalesce(carry["_c_cnt"], F.lit(0))).cast("long").alias("_n"))
    for s in sums:
        out.append((local[f"_l_{s}"] + F.coalesce(carry[f"_c_{s}"], F.lit(0))).alias(f"{s}_acc"))
    for p in previous:
        out.append(F.when(local["_ln"] == 1, carry[f"_c_{p}"]).otherwise(local[f"_lp_{p}"]).alias(f"{p}_prev"))
    return joined.select(*out)


def _numbered(ranged: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``_n`` to sorted partitions: the place in the partition, from the row id, after the rows of all earlier ones."""
    rows = materialize(ranged.select(*columns, F.monotonically_increasing_id().alias("_row")))
    counts = rows.groupBy(F.shiftright("_row", 33).alias("_pid")).count()
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select("_pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(F.broadcast(carry), F.shiftright("_row", 33) == F.col("_pid")) \
        .select(*[rows[c] for c in columns], (place + F.col("_before")).cast("long").alias("_n"))


def assign_identity(
    df: DataFrame, column: str, order_by: list[str], seed: int = 1, step: int = 1,
    group_by: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Number rows densely in ``order_by`` order, as an identity column would.

    The first row gets ``seed`` and each next row ``step`` more; with
    ``group_by`` numbering restarts in every group.  The result does not
    depend on how the input is split into partitions.
    """
    scanned = ordered_scan(df, order_by, group_by)
    return scanned.withColumn(column, (F.lit(seed) + (F.col("_n") - 1) * F.lit(step)).cast("long")).drop("_n")


def ntile_from_rank(rank: Column, n: Column | int, buckets: int) -> Column:
    """Bucket 1..buckets of a 1-based rank among n rows; first buckets larger by one."""
    n = F.lit(n) if isinstance(n, int) else n
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rank - big - 1) / q) + 1
    ).cast("int")
