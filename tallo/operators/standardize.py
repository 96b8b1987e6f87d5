"""Map free-text spellings to canonical values through a caller-supplied alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Alias tables are lookup lists; above this many rows the lookup is a shuffle join.
BROADCAST_ALIAS_ROWS = 1_000_000


def standardize_values(df: DataFrame, column: str, aliases: DataFrame, alias_col: str = "alias",
                       canonical_col: str = "pais", flag_col: str = "mapeado") -> DataFrame:
    """Replace ``column`` by the canonical value of its alias, flagging unknown values.

    The lookup key is the value trimmed and lower-cased.  Known keys take the
    alias table's canonical value and ``flag_col`` true; unknown values keep
    their trimmed spelling with ``flag_col`` false; null stays null (false).
    The alias table is broadcast only after its size has been checked.
    """
    lookup = aliases.select(F.col(alias_col).alias("_alias"), F.col(canonical_col).alias("_canon")) \
        .dropDuplicates(["_alias"])
    if lookup.count() <= BROADCAST_ALIAS_ROWS:
        lookup = F.broadcast(lookup)
    keyed = df.withColumn("_alias", F.lower(F.trim(F.col(column))))
    joined = keyed.join(lookup, "_alias", "left")
    mapped = F.col("_canon").isNotNull()
    return joined.withColumn(column, F.when(mapped, F.col("_canon")).otherwise(F.trim(F.col(column)))) \
        .withColumn(flag_col, mapped).drop("_alias", "_canon")
