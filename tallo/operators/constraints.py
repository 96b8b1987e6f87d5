"""Row rules of a declared table: required values, lengths, keys and references.

Every check adds codes 'rule:column' to an ``_errors`` array column instead of
filtering, so one pass over the data collects every reason of every row and
valid plus rejected always equals the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fit_to_length, stored_length
from ..session import materialize
from .scan import ordered_scan

ERRORS = "_errors"

# Parent key sets up to this many rows are broadcast to the reference check.
BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class Checked:
    """Rows split by the rules: ``valid`` without errors, ``rejected`` with a ``reasons`` text."""

    valid: DataFrame
    rejected: DataFrame


def with_errors(df: DataFrame) -> DataFrame:
    if ERRORS in df.columns:
        return df
    return df.withColumn(ERRORS, F.array().cast("array<string>"))


def add_errors(df: DataFrame, rules: list[tuple[Column, str]]) -> DataFrame:
    """Append the code of every rule whose condition is true (null conditions pass)."""
    df = with_errors(df)
    if not rules:
        return df
    flags = F.array(*[F.when(cond, F.lit(code)) for cond, code in rules])
    return df.withColumn(ERRORS, F.concat(F.col(ERRORS), F.array_compact(flags)))


def reasons(col: str = ERRORS) -> Column:
    """Codes sorted ascending and joined by ','."""
    return F.array_join(F.array_sort(F.array_distinct(F.col(col))), ",")


def split(df: DataFrame) -> Checked:
    valid = df.where(F.size(ERRORS) == 0).drop(ERRORS)
    rejected = df.where(F.size(ERRORS) > 0).withColumn("reasons", reasons()).drop(ERRORS)
    return Checked(valid, rejected)


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """'not_null:c' where a required column is null; the empty string is a value."""
    return add_errors(df, [(F.col(c).isNull(), f"not_null:{c}") for c in columns])


def check_length(df: DataFrame, limits: dict[str, int], fit: bool = True) -> DataFrame:
    """'length:c' where text is longer than its limit once trailing spaces are removed.

    Characters are counted, not bytes.  With ``fit`` the trailing spaces that
    run past a limit are cut from the values kept.
    """
    df = add_errors(df, [(stored_length(c) > n, f"length:{c}") for c, n in limits.items()])
    if fit:
        for c, n in limits.items():
            df = df.withColumn(c, fit_to_length(c, n))
    return df


def length_violations(df: DataFrame, key: str, limits: dict[str, int]) -> DataFrame:
    """One row per value over its limit: key, columna, longitud, limite."""
    items = [F.struct(F.lit(c).alias("columna"), stored_length(c).cast("int").alias("longitud"),
                      F.lit(n).alias("limite")) for c, n in limits.items()]
    exploded = df.select(key, F.explode(F.array(*items)).alias("_v"))
    return exploded.where(F.col("_v.longitud") > F.col("_v.limite")).select(key, "_v.columna", "_v.longitud",
                                                                            "_v.limite")


def check_primary_key(df: DataFrame, key: list[str] | str, order_by: list[str] | None = None,
                      code: str | None = None) -> DataFrame:
    """'pk:key' on every row of a repeated key but the first in ``order_by`` order.

    The first row by ``order_by`` (all other columns by default) keeps the
    key; identical copies are interchangeable.  Rows with a null key are left
    to the not-null rule.  Keys are counted first (an aggregation with
    map-side combining); only rows of repeated keys go through the ordered
    scan, which spreads even a key held by a huge number of rows over many
    tasks (see :func:`ordered_scan`).
    """
    keys = [key] if isinstance(key, str) else list(key)
    df = with_errors(df)
    order_by = order_by or [c for c in df.columns if c not in keys and c != ERRORS]
    sortable = [c for c in order_by if not str(df.schema[c].dataType).startswith("Array")]
    code = code or "pk:" + ",".join(keys)
    repeated = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_kc")).where(F.col("_kc") > 1))
    n_keys = repeated.count()
    if n_keys == 0:
        return df
    repeated_keys = repeated.select(*keys, F.lit(True).alias("_rep"))
    if n_keys <= BROADCAST_KEYS:
        repeated_keys = F.broadcast(repeated_keys)
    tagged = df.join(repeated_keys, keys, "left")
    singles = tagged.where(F.col("_rep").isNull()).drop("_rep")
    repeats = tagged.where(F.col("_rep").isNotNull()).drop("_rep")
    ranked = ordered_scan(repeats, sortable, keys)
    flagged = add_errors(ranked, [(F.col("_n") > 1, code)]).drop("_n")
    return singles.unionByName(flagged)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent.

    The distinct values are compared with the parents, so that the rows themselves are only moved or sorted when very
    many values are missing.
    """
    keys = parent.select(F.col(parent_key).alias(column))
    missing = materialize(child.select(column).where(F.col(column).isNotNull()).distinct().join(keys, column, "left_anti"))
    return child.join(F.broadcast(missing) if missing.count() <= BROADCAST_KEYS else missing, column, "left_semi")


def key_set(parent: DataFrame, parent_key: str, alias: str, rows: int | None = None) -> DataFrame:
    """Distinct parent keys with a marker, broadcast only when the count proves it small."""
    keys = parent.select(F.col(parent_key).alias(alias)).where(F.col(alias).isNotNull()).distinct() \
        .withColumn("_found_" + alias, F.lit(True))
    if rows is not None and rows <= BROADCAST_KEYS:
        return F.broadcast(keys)
    return keys


def check_foreign_key(df: DataFrame, column: str, parent_keys: DataFrame, code: str | None = None,
                      scope: list[str] | None = None) -> DataFrame:
    """'fk:column' where a non-null value is not among ``parent_keys``.

    ``parent_keys`` comes from :func:`key_set` with the alias ``column``; with
    ``scope`` (such as a source file) keys match only within the same scope.
    """
    scope = scope or []
    marker = "_found_" + column
    joined = with_errors(df).join(parent_keys, scope + [column], "left")
    missing = F.col(column).isNotNull() & F.col(marker).isNull()
    return add_errors(joined, [(missing, code or f"fk:{column}")]).drop(marker)


def coerce_to_schema(df: DataFrame, schema) -> DataFrame:
    """Columns of the declared schema in declared order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                     *[c for c in df.columns if c.startswith("_")])


def apply_defaults(df: DataFrame, spec) -> DataFrame:
    """Complete a source that omits columns: each absent column takes its declared default.

    Delivered columns keep their values, delivered nulls included; the result
    has the table's full schema in declared order.
    """
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def check_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Named row rules: a rule's name is added to ``_errors`` where its condition is true.

    A condition that is null (a comparison with a missing value) passes.
    """
    return add_errors(df, [(cond, name) for name, cond in rules.items()])
