"""Trees stored as (id, parent_id) rows: acceptance of boss chains and flattening.

Both operators use pointer jumping: every row keeps a pointer to an ancestor
and, each round, replaces it by that ancestor's pointer while combining what
lies between.  A chain of depth d is resolved in about log2(d) rounds, each
one join of the rows with themselves, checkpointed so the plan stays small.
Rows that are still unresolved after the round bound sit in or below a cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _rounds_for(n: int) -> int:
    return max(2, math.ceil(math.log2(max(n, 2))) + 2)


def accept_chains(nodes: DataFrame, key: str, parent: str, good: str, scope: list[str] | None = None) -> DataFrame:
    """Decide, per row, whether it and every boss up its chain are acceptable.

    ``nodes`` has one row per ``key`` (within ``scope``, such as a source
    file).  A row is accepted when ``good`` is true and its ``parent`` is
    null, equals its own key, or is the key of an accepted row with a
    smaller key.  Returns ``scope + [key, "_accepted", "_parent_status"]``
    where the status is 'ok', 'missing' (no row has that key), 'later' (the
    parent's key is larger) or 'cascade' (the parent is rejected).
    """
    scope = scope or []
    base = nodes.select(*scope, F.col(key).alias("_k"), F.col(parent).alias("_p"), F.col(good).alias("_good"))
    ids = base.select(*scope, F.col("_k").alias("_p"), F.lit(True).alias("_exists"))
    base = base.join(ids, scope + ["_p"], "left")
    terminal = F.col("_p").isNull() | (F.col("_p") == F.col("_k"))
    status = (
        F.when(terminal, F.lit("ok"))
        .when(F.col("_exists").isNull(), F.lit("missing"))
        .when(F.col("_p") > F.col("_k"), F.lit("later"))
        .otherwise(F.lit("ok"))
    )
    state = base.select(*scope, "_k", "_p", status.alias("_status"), "_good")
    # _ok: every row from here up to (not including) the pointer is acceptable; _ptr: next unchecked ancestor.
    state = state.select(
        *scope, "_k", "_p", "_status",
        (F.col("_good") & (F.col("_status") == "ok")).alias("_ok"),
        F.when(terminal | (F.col("_status") != "ok"), None).otherwise(F.col("_p")).alias("_ptr"),
    )
    state = materialize(state)
    total = state.count()
    bound = _rounds_for(total)
    for round_no in range(bound + 1):
        active = state.where(F.col("_ptr").isNotNull() & F.col("_ok")).count()
        if active == 0:
            break
        if round_no == bound:
            raise RuntimeError("boss chains did not resolve within the round bound")
        anc = state.select(*scope, F.col("_k").alias("_ptr"), F.col("_ok").alias("_aok"), F.col("_ptr").alias("_aptr"))
        step = state.join(anc, scope + ["_ptr"], "left")
        moving = F.col("_ptr").isNotNull() & F.col("_ok")
        state = step.select(
            *scope, "_k", "_p", "_status",
            F.when(moving, F.col("_ok") & F.coalesce(F.col("_aok"), F.lit(False))).otherwise(F.col("_ok")).alias("_ok"),
            F.when(moving, F.col("_aptr")).otherwise(F.col("_ptr")).alias("_ptr"),
        )
        state = materialize(state)
    # A row whose own rules pass but whose chain fails is rejected because of its parent.
    parent_ok = F.col("_status") != "ok"
    boss = state.select(*scope, F.col("_k").alias("_p"), F.col("_ok").alias("_pok"))
    out = state.join(boss, scope + ["_p"], "left")
    terminal = F.col("_p").isNull() | (F.col("_p") == F.col("_k"))
    parent_status = (
        F.when(parent_ok, F.col("_status"))
        .when(terminal, F.lit("ok"))
        .when(F.coalesce(F.col("_pok"), F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("cascade"))
    )
    return out.select(*scope, F.col("_k").alias(key), F.col("_ok").alias("_accepted"),
                      parent_status.alias("_parent_status"))


def _climb(state: DataFrame, merged: dict[str, Column]) -> DataFrame:
    """Follow the pointer ``_up`` of every row until it is null.

    Each round a row takes over the pointer of the row ``_k`` that it points to, and ``merged`` says how its other
    columns combine with that row's, named with the prefix ``_above``.  Only unfinished rows are joined.  Rows in or
    below a cycle keep a pointer when the rounds that the longest possible chain needs are over.
    """
    state = materialize(state)
    for _ in range(_rounds_for(state.count())):
        moving = state.where(F.col("_up").isNotNull())
        if moving.isEmpty():
            break
        above = state.select(F.col("_k").alias("_up"), F.col("_up").alias("_above_up"),
                             *[F.col(c).alias(f"_above{c}") for c in merged])
        moved = moving.join(above, "_up", "left").withColumns({"_up": F.col("_above_up"), **merged})
        state = materialize(state.where(F.col("_up").isNull()).unionByName(moved.select(*state.columns)))
    return state


def flatten_hierarchy(df: DataFrame, key: str, parent: str) -> DataFrame:
    """Root, level and path ('/'-joined ids from the root) of every row of a tree.

    Roots have a null parent.  A row is reached when it is a root or its
    parent is a reached row other than itself; rows under a missing parent,
    their own parent or a cycle are unreached (alcanzable false, other
    columns null).  Depth is unbounded.  Roots and levels are found first,
    with numbers only; paths are then built for reached rows alone, so a
    cycle never grows any text.
    """
    nodes = df.select(F.col(key).alias("_k"), F.col(parent).alias("_p")).dropDuplicates(["_k"])
    levels = _climb(
        nodes.select("_k", "_p", F.when(F.col("_p") != F.col("_k"), F.col("_p")).alias("_up"),
                     F.when(F.col("_p").isNull(), F.col("_k")).alias("_root"), F.lit(1).cast("long").alias("_level")),
        {"_root": F.col("_above_root"), "_level": F.col("_level") + F.col("_above_level")})
    reached = F.col("_root").isNotNull()
    paths = _climb(
        levels.where(reached).select("_k", "_root", "_level", F.col("_p").alias("_up"),
                                     F.col("_k").cast("string").alias("_path")),
        {"_path": F.concat_ws("/", "_above_path", "_path")})
    unreached = levels.where(~reached).select("_k", "_root", F.lit(None).cast("long").alias("_level"),
                                              F.lit(None).cast("string").alias("_path"))
    return paths.select("_k", "_root", "_level", "_path").unionByName(unreached).select(
        F.col("_k").alias(key), reached.alias("alcanzable"), F.col("_root").alias("id_raiz"),
        F.col("_level").cast("int").alias("nivel"), F.col("_path").alias("ruta"))


def management_span(flat: DataFrame, df: DataFrame, key: str, parent: str) -> DataFrame:
    """Direct reports, all reports and depth below every reached row of a flattened tree."""
    reached = flat.where("alcanzable").select(key, "nivel", "ruta")
    links = df.select(F.col(key).alias("_c"), F.col(parent).alias("_b")).dropDuplicates(["_c"])
    reached_links = links.join(reached.select(F.col(key).alias("_c")), "_c", "left_semi") \
        .where(F.col("_b").isNotNull() & (F.col("_b") != F.col("_c")))
    directs = reached_links.groupBy(F.col("_b").alias(key)).agg(F.count(F.lit(1)).alias("directos"))
    # Every reached row counts once under each ancestor on its path.
    below = reached.select(F.col("nivel").alias("_lvl"), F.posexplode(F.split("ruta", "/")).alias("_pos", "_anc")) \
        .where(F.col("_pos") < F.col("_lvl") - 1) \
        .groupBy(F.col("_anc").cast("long").alias(key)).agg(
            F.count(F.lit(1)).alias("total"), F.max("_lvl").alias("_deepest"))
    out = reached.join(directs, key, "left").join(below, key, "left")
    return out.select(
        key, F.coalesce("directos", F.lit(0)).cast("long").alias("directos"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.col("_deepest") - F.col("nivel"), F.lit(0)).cast("int").alias("profundidad"),
    )
