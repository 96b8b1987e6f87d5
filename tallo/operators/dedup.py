"""Duplicate handling: merging rows that repeat under a new key, and grouping likely duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import free_shuffles, new_work_dir


def canonical_keys(df: DataFrame, key: str, match_on: list[str], canonical: str = "id_canonico") -> DataFrame:
    """Map every key to the lowest key of the rows equal to it on ``match_on`` (nulls equal).

    The lowest key per group comes from an aggregation with map-side
    combining, so a huge group of repeats costs no single task more than its
    share; the map is joined back on the matched columns.
    """
    groups = df.groupBy(*match_on).agg(F.min(key).alias(canonical))
    rows = df.select(key, *match_on).alias("r")
    g = groups.alias("g")
    cond = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in match_on])
    return rows.join(g, cond, "inner").select(F.col(f"r.{key}").alias(key), F.col(f"g.{canonical}").alias(canonical)) \
        .dropDuplicates([key])


def repoint(child: DataFrame, column: str, mapping: DataFrame, key: str, canonical: str = "id_canonico") -> DataFrame:
    """Rewrite ``child.column`` through a key map; unknown values are left unchanged."""
    m = mapping.select(F.col(key).alias("_from"), F.col(canonical).alias("_to"))
    j = child.join(m, child[column] == m["_from"], "left")
    return j.withColumn(column, F.coalesce(F.col("_to"), F.col(column))).drop("_from", "_to").select(*child.columns)


def merge_duplicates(df: DataFrame, key: str, match_on: list[str],
                     children: dict[str, tuple[DataFrame, str]]) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Keep the lowest key of each group of matching rows and re-point children to it.

    Returns the key map (key, id_canonico), the surviving rows and every child
    (given as name -> (DataFrame, referencing column)) with its references
    rewritten; unknown references are left unchanged and no child row is lost.
    """
    mapping = canonical_keys(df, key, match_on)
    survivors = df.join(mapping.where(F.col(key) == F.col("id_canonico")).select(key), key, "left_semi")
    rewritten = {name: repoint(child, column, mapping, key) for name, (child, column) in children.items()}
    return mapping, survivors, rewritten


def connected_components(memberships: DataFrame, item: str, key: str, max_rounds: int = 10_000) -> DataFrame:
    """Label every item with the lowest item sharing a key with it, transitively.

    ``memberships`` holds (item, key) pairs; items sharing any key are linked.
    Labels spread through key groups as a minimum per group (never by pairing
    the members of a group) and on to the item that gave the former label, with
    a shortcut step that follows a label's own label, until no label changes.
    The rounds grow with the logarithm of the longest chain of links.  Returns
    (item, label) for every item.

    Every round is read back from Parquet, whose size Spark knows.  A checkpoint would keep the estimated size of
    its plan instead, a product over all joins so far, whose digits double in every round and fill the driver.
    """
    spark, folder = memberships.sparkSession, new_work_dir(memberships.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = memberships.select(F.col(item).alias("_i"), F.col(key).alias("_k")).where(F.col("_k").isNotNull()) \
        .dropDuplicates()
    pairs = stored(pairs, "pairs")
    labels = stored(pairs.select("_i").distinct().withColumn("_l", F.col("_i")), "start")
    for number in range(max_rounds):
        group_min = pairs.join(labels, "_i").groupBy("_k").agg(F.min("_l").alias("_gl"))
        proposed = pairs.join(group_min, "_k").groupBy("_i").agg(F.min("_gl").alias("_nl"))
        # A better label goes to the item and to the item it was labelled with, so whole groups join at once.
        stepped = labels.join(proposed, "_i", "left").select(F.explode(F.array(
            F.struct("_i", F.least("_l", "_nl").alias("_l")), F.struct(F.col("_l").alias("_i"), F.least("_l", "_nl").alias("_l")))
        ).alias("_s")).groupBy("_s._i").agg(F.min("_s._l").alias("_l"))
        hop = stepped.select(F.col("_i").alias("_h"), F.col("_l").alias("_hl"))
        shortcut = stepped.join(hop, stepped["_l"] == hop["_h"], "left").select(
            "_i", F.least(F.col("_l"), F.coalesce(F.col("_hl"), F.col("_l"))).alias("_l"))
        shortcut = stored(shortcut, f"round-{number}")
        changed = shortcut.join(labels.withColumnRenamed("_l", "_old"), "_i").where(F.col("_l") != F.col("_old")).count()
        labels = shortcut
        free_shuffles(spark)
        if changed == 0:
            return labels.select(F.col("_i").alias(item), F.col("_l").alias("label"))
    raise RuntimeError("connected components did not converge")
