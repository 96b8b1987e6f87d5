"""Constraint-checked loading of related tables into a database.

A load validates every table against its spec, parents before children, and
stages the checked rows (with their error codes) as Parquet in the shared
work folder.  A foreign key counts only the rows its parent's load accepted,
so a rejection cascades to children and grandchildren.  With ``on_error='fail'``
nothing is published when any row is rejected.

Tables are published in two steps: all are written under hidden names first, then each takes the place of the old one
by a rename, so nobody reads a half-written table.  A record in a folder that all applications share says which input
was checked and which tables are written.  A load that was stopped resumes there, also in another application; with any
other input, filter or cleaning step it starts afresh.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..operators.constraints import (
    ERRORS,
    add_errors,
    check_foreign_key,
    check_length,
    check_not_null,
    apply_defaults,
    check_primary_key,
    key_set,
    reasons,
)
from ..operators.hierarchy import accept_chains
from ..operators.scan import assign_identity
from ..session import delete_path, materialize, new_work_dir, path_exists, read_text_file, state_root, write_text_file
from ..sources.tables import read_table
from ..spec import TableSpec, dependency_order

QUARANTINE = "cuarentena"
QUARANTINE_SCHEMA = "id BIGINT, reasons STRING, fila STRING, tabla STRING"
# Ending of the name under which a table is written before it takes the place of the old one.
NEW = "__nueva"
# Parts of a plan whose rows or code its text does not show.
_OPAQUE = re.compile(r"LocalRelation|RDD|Python|Pandas|Arrow|UDF|InMemoryRelation")


class LoadStopped(RuntimeError):
    """Raised when a load is asked to stop after writing a given table."""


# Staging folders created by this process; only these are removed when a load finishes.
_CREATED_STAGING: set[str] = set()


# ---------------------------------------------------------------- validation


def validate_table(df: DataFrame, spec: TableSpec, parent_keys: dict[str, DataFrame],
                   stored: DataFrame | None = None) -> DataFrame:
    """The table's declared columns plus ``_errors``: every rule each row breaks.

    Columns the source omits take their declared defaults and present ones
    are cast to the declared types.  ``parent_keys`` maps each foreign-key
    column to the accepted keys of its parent (see :func:`key_set`).  A self reference is checked last: the
    parent must be null, the row itself, or an accepted row with a smaller key.
    ``stored`` holds the table's rows so far: their keys are taken, and they count as accepted parents.
    """
    out = apply_defaults(df, spec)
    out = check_not_null(out, spec.required)
    out = check_length(out, spec.limits)
    out = check_primary_key(out, spec.key)
    if stored is not None:
        taken = stored.select(spec.key, F.lit(True).alias("_taken"))
        out = add_errors(out.join(taken, spec.key, "left"), [(F.col("_taken"), f"pk:{spec.key}")]).drop("_taken")
    for fk in spec.parent_keys:
        out = check_foreign_key(out, fk.column, parent_keys[fk.column])
    ref = spec.self_reference
    if ref is not None:
        out = _check_self_reference(out, spec.key, ref.column, stored)
    return out


def _check_self_reference(df: DataFrame, key: str, parent: str, stored: DataFrame | None = None) -> DataFrame:
    pk_code = f"pk:{key}"
    winners = df.where(~F.array_contains(ERRORS, pk_code) & F.col(key).isNotNull()) \
        .select(key, parent, (F.size(ERRORS) == 0).alias("_good"))
    if stored is not None:
        # Only stored rows that a new one names are needed; their own chains were accepted before.
        named = winners.select(F.col(parent).alias(key)).distinct()
        winners = winners.unionByName(stored.select(key).join(named, key, "left_semi").select(
            key, F.lit(None).cast("long").alias(parent), F.lit(True).alias("_good")))
    chains = accept_chains(winners, key, parent, "_good").select(key, "_parent_status")
    joined = df.join(chains, key, "left")
    bad_parent = F.coalesce(F.col("_parent_status"), F.lit("ok")) != "ok"
    return add_errors(joined, [(bad_parent, f"fk:{parent}")]).drop("_parent_status")


# ---------------------------------------------------------------- database


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(spec: TableSpec) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in spec.schema().fields)


def _database_location(spark: SparkSession, database: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}-{uuid.uuid4().hex}.db"


def create_database(spark: SparkSession, database: str) -> None:
    """Create the database (if absent) in a fresh folder of the warehouse."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE {_quote(database)} LOCATION '{_database_location(spark, database)}'")


def create_table(spark: SparkSession, database: str, spec: TableSpec, buckets: int | None = None) -> None:
    """Declare an empty Parquet table with the spec's columns; rules stay in the spec.

    With ``buckets``, a table whose spec names a ``bucket_by`` column is
    bucketed by it, so tables bucketed alike join without a shuffle.
    """
    layout = ""
    if buckets and spec.bucket_by:
        layout = f" CLUSTERED BY ({_quote(spec.bucket_by)}) INTO {int(buckets)} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(database)}.{_quote(spec.name)} ({_ddl(spec)}) USING parquet"
              + layout)


def reset_database(spark: SparkSession, database: str = "vivero",
                   specs: tuple[TableSpec, ...] = retail.TABLES, buckets: int | None = None) -> None:
    """Drop the database with all its tables, recreate it, make it current, declare the tables."""
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(database)} CASCADE")
    create_database(spark, database)
    spark.catalog.setCurrentDatabase(database)
    for spec in specs:
        create_table(spark, database, spec, buckets)


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """One row per table of the database: tabla, filas."""
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        rows.append((t.name, spark.table(f"{_quote(database)}.{_quote(t.name)}").count()))
    return spark.createDataFrame(rows, "tabla string, filas bigint")


def _ensure_quarantine(spark: SparkSession, database: str, name: str = QUARANTINE) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(database)}.{name} ({QUARANTINE_SCHEMA}) "
              f"USING parquet PARTITIONED BY (tabla)")


# ---------------------------------------------------------------- staging and publishing


def _file_state(spark: SparkSession, files: list[str]) -> str:
    """Name, size and modification time of each file, so that a replaced file counts as another source."""
    jvm, parts = spark.sparkContext._jvm, []
    for name in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        parts.append(f"{name}:{status.getLen()}:{status.getModificationTime()}")
    return ",".join(parts)


def _plan_text(df: DataFrame) -> str:
    """Filters, joins and expressions of a source as text that another application gives too; unique if it hides any."""
    spark, option = df.sparkSession, "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(option)
    spark.conf.set(option, "1000000")
    try:
        text = df._jdf.queryExecution().analyzed().canonicalized().toString()
    finally:
        spark.conf.set(option, before)
    return uuid.uuid4().hex if _OPAQUE.search(text) else text


def _fingerprint(sources: dict[str, DataFrame], names: list[str], database: str, on_error: str,
                 buckets: int | None = None) -> str:
    parts = [database, on_error, ",".join(names), str(buckets)]
    for n in sorted(sources):
        df = sources[n]
        # Rows without files cannot be recognised later, so a load of them always starts afresh.
        state = _file_state(df.sparkSession, df.inputFiles()) or uuid.uuid4().hex
        parts.append(f"{n}:{df.schema.json()}:{_plan_text(df)}:{state}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()


def _state_path(spark: SparkSession, database: str, names: list[str]) -> str:
    tag = hashlib.sha1(",".join(names).encode()).hexdigest()[:12]
    return f"{state_root(spark)}/tallo-load-state/{database}-{tag}.json"


def stage_tables(spark: SparkSession, sources: dict[str, DataFrame], specs: list[TableSpec],
                 staging: str) -> dict[str, tuple[int, int]]:
    """Validate tables in dependency order and write each, with its errors, under ``staging``.

    Returns accepted and rejected counts per table.
    """
    counts: dict[str, tuple[int, int]] = {}
    accepted_keys: dict[str, tuple[DataFrame, int]] = {}
    for spec in dependency_order(specs):
        parents = {}
        for fk in spec.parent_keys:
            parent_rows, parent_count = accepted_keys[fk.parent]
            parents[fk.column] = key_set(parent_rows, fk.parent_key, fk.column, parent_count)
        checked = validate_table(sources[spec.name], spec, parents)
        path = f"{staging}/{spec.name}"
        # The counts are gathered while the rows are written, without another pass.
        tally = Observation(f"tally_{spec.name}")
        ok = F.size(ERRORS) == 0
        checked.observe(tally, F.count(F.when(ok, 1)).alias("accepted"),
                        F.count(F.when(~ok, 1)).alias("rejected")).write.mode("overwrite").parquet(path)
        staged = spark.read.parquet(path)
        metrics = tally.get
        counts[spec.name] = (int(metrics["accepted"]), int(metrics["rejected"]))
        accepted_keys[spec.name] = (staged.where(F.size(ERRORS) == 0), counts[spec.name][0])
    return counts


def _write_new(spark: SparkSession, database: str, spec: TableSpec, staging: str, quarantine: str,
               buckets: int | None = None) -> None:
    """Write the accepted rows under the hidden name and the rejected ones to their part of ``quarantine``."""
    staged, hidden = spark.read.parquet(f"{staging}/{spec.name}"), replace(spec, name=spec.name + NEW)
    target = f"{_quote(database)}.{_quote(hidden.name)}"
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    create_table(spark, database, hidden, buckets)
    valid = staged.where(F.size(ERRORS) == 0).select(*spec.column_names)
    if buckets and spec.bucket_by:
        # One file per bucket instead of one per task and bucket.
        valid = valid.repartition(int(buckets), spec.bucket_by)
    valid.write.insertInto(target, overwrite=True)
    _ensure_quarantine(spark, database, quarantine)
    bad = staged.where(F.size(ERRORS) > 0).select(
        F.col(spec.key).cast("long").alias("id"), reasons().alias("reasons"),
        F.to_json(F.struct(*spec.column_names)).alias("fila"))
    view = f"_tallo_quarantine_{spec.name}"
    bad.createOrReplaceTempView(view)
    # Replaces this table's partition of the quarantine only.
    spark.sql(f"INSERT OVERWRITE TABLE {_quote(database)}.{quarantine} PARTITION (tabla = '{spec.name}') "
              f"SELECT id, reasons, fila FROM {view}")
    spark.catalog.dropTempView(view)


def _switch(spark: SparkSession, database: str, names: list[str]) -> None:
    """Let the newly written tables take the place of the old ones; a table that was switched before is left alone."""
    for name in names:
        if spark.catalog.tableExists(f"{_quote(database)}.{_quote(name + NEW)}"):
            spark.sql(f"DROP TABLE IF EXISTS {_quote(database)}.{_quote(name)}")
            spark.sql(f"ALTER TABLE {_quote(database)}.{_quote(name + NEW)} RENAME TO {_quote(database)}.{_quote(name)}")


def _drop_others(spark: SparkSession, database: str, keep: list[str]) -> None:
    """Drop everything in the database but the tables that are being replaced."""
    for t in spark.catalog.listTables(database):
        if not t.isTemporary and t.name.removesuffix(NEW) not in keep:
            kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} IF EXISTS {_quote(database)}.{_quote(t.name)}")


def publish_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> None:
    """Write tables to a database, all under hidden names first, then let them take the place of the old ones."""
    create_database(spark, database)
    for name, df in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {_quote(database)}.{_quote(name + NEW)}")
        df.write.format("parquet").saveAsTable(f"{_quote(database)}.{_quote(name + NEW)}")
    _switch(spark, database, list(tables))


def load_tables(spark: SparkSession, sources: dict[str, DataFrame], database: str = "vivero",
                on_error: str = "quarantine", publish: list[str] | None = None, reset: bool = True,
                specs: tuple[TableSpec, ...] = retail.TABLES, stop_after: str | None = None,
                buckets: int | None = None) -> DataFrame:
    """Validate, then publish tables; the report has tabla, aceptadas, rechazadas.

    ``sources`` holds a DataFrame per table to check (parents of published
    tables must be among them).  ``publish`` names the tables to write (all
    by default); ``reset`` renews the whole database, so that it holds nothing else.  With
    ``on_error='fail'`` nothing is written when any row is rejected.  When a
    previous run with the same inputs stopped part-way, the load resumes: the
    staged checks are reused and tables that were written are not written
    again.  ``stop_after`` stops the run once that table is written; readers still see the old tables then.
    ``buckets`` stores the tables whose spec names a ``bucket_by`` column
    (orders and order lines, by order) in that many buckets.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    chosen = [s for s in specs if s.name in sources]
    names = [s.name for s in dependency_order(chosen)]
    publish = names if publish is None else [n for n in names if n in publish]
    state_path = _state_path(spark, database, names)
    fingerprint = _fingerprint(sources, names, database, on_error, buckets)
    state = json.loads(read_text_file(spark, state_path) or "{}")
    if state.get("fingerprint") != fingerprint or state.get("status") == "done" or not path_exists(spark, state["staging"]):
        staging = new_work_dir(spark, "tallo-load-staging")
        _CREATED_STAGING.add(staging)
        counts = stage_tables(spark, sources, chosen, staging)
        state = {"fingerprint": fingerprint, "staging": staging, "status": "staged", "written": [],
                 "counts": {k: list(v) for k, v in counts.items()}}
        write_text_file(spark, state_path, json.dumps(state))
    counts = {k: tuple(v) for k, v in state["counts"].items()}
    report = spark.createDataFrame([(n, counts[n][0], counts[n][1]) for n in publish],
                                   "tabla string, aceptadas bigint, rechazadas bigint")
    if on_error == "fail" and any(counts[n][1] for n in names):
        _finish(spark, state, state_path)
        return report
    by_name = {s.name: s for s in chosen}
    create_database(spark, database)
    quarantine = QUARANTINE + NEW if reset else QUARANTINE
    switching = state["status"] == "switching"
    for name in publish:
        # The catalog decides too: one that lives with its application has forgotten what a stopped load wrote.
        there = [spark.catalog.tableExists(f"{_quote(database)}.{_quote(n)}") for n in (name + NEW, name)]
        if name in state["written"] and (there[0] or (switching and there[1])):
            continue
        _write_new(spark, database, by_name[name], state["staging"], quarantine, buckets)
        state["written"].append(name)
        write_text_file(spark, state_path, json.dumps(state))
        if stop_after == name:
            raise LoadStopped(f"stopped after writing {name}")
    state["status"] = "switching"
    write_text_file(spark, state_path, json.dumps(state))
    if reset:
        _drop_others(spark, database, [*publish, QUARANTINE])
    _switch(spark, database, [*publish, QUARANTINE] if reset else publish)
    if reset:
        spark.catalog.setCurrentDatabase(database)
        for spec in specs:
            create_table(spark, database, spec, buckets)
    _finish(spark, state, state_path)
    return report


def _finish(spark: SparkSession, state: dict, state_path: str) -> None:
    state["status"] = "done"
    write_text_file(spark, state_path, json.dumps(state))
    if state["staging"] in _CREATED_STAGING:
        delete_path(spark, state["staging"])
        _CREATED_STAGING.discard(state["staging"])


def quarantine_rows(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Rejected rows of one table: its key column and the reasons."""
    spec = retail.BY_NAME[table]
    return spark.table(f"{_quote(database)}.{QUARANTINE}").where(F.col("tabla") == table) \
        .select(F.col("id").alias(spec.key), "reasons")


# ---------------------------------------------------------------- jobs on a folder of tables


def _sources(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def _ancestors(name: str) -> list[str]:
    todo, seen = [name], []
    while todo:
        n = todo.pop()
        if n in seen:
            continue
        seen.append(n)
        todo.extend(fk.parent for fk in retail.BY_NAME[n].parent_keys)
    return seen


def load_one_table(spark: SparkSession, data_dir: str, table: str, database: str = "vivero") -> DataFrame:
    """Load one table (checking it against its accepted parents) and return its rejected rows."""
    sources = _sources(spark, data_dir, _ancestors(table))
    load_tables(spark, sources, database, publish=[table], reset=False)
    # A checkpointed copy stays readable even if the database is reset afterwards.
    return materialize(quarantine_rows(spark, database, table))


def load_oficina_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_one_table(spark, data_dir, "oficina")


def load_empleado_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_one_table(spark, data_dir, "empleado")


def load_categoria_producto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_one_table(spark, data_dir, "categoria_producto")


def load_cliente_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_one_table(spark, data_dir, "cliente")


def load_producto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_one_table(spark, data_dir, "producto")


def load_pedido_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_one_table(spark, data_dir, "pedido")


def load_detalle_pedido_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_one_table(spark, data_dir, "detalle_pedido")


def load_pago_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_one_table(spark, data_dir, "pago")


def load_database_job(spark: SparkSession, data_dir: str, database: str = "vivero",
                      on_error: str = "quarantine", buckets: int | None = None) -> DataFrame:
    """Fully reload the eight tables, parents first; one report row per table.

    Orders and order lines are stored bucketed by order (as many buckets as
    the session's shuffle partitions unless ``buckets`` says otherwise), so
    joins between them over the loaded database need no shuffle.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return load_tables(spark, _sources(spark, data_dir, retail.TABLE_NAMES), database, on_error, buckets=buckets)


def restart_load_after_stop_job(spark: SparkSession, data_dir: str, database: str = "vivero",
                                stop_after: str = "cliente") -> DataFrame:
    """Run a full reload that stops after ``stop_after``, then run it again to completion."""
    sources = _sources(spark, data_dir, retail.TABLE_NAMES)
    try:
        load_tables(spark, sources, database, "quarantine", stop_after=stop_after)
    except LoadStopped:
        pass
    return load_tables(spark, sources, database, "quarantine")


# ---------------------------------------------------------------- appends with a running identity


def append_rows(spark: SparkSession, batch: DataFrame, target: str, identity: str, order_by: list[str]) -> int:
    """Append a batch to a Parquet folder, numbering it after the highest identity already stored.

    Returns the highest identity issued.  Rows are numbered densely in
    ``order_by`` order; nothing is validated or dropped.
    """
    start = 0
    if path_exists(spark, target):
        top = spark.read.parquet(target).agg(F.max(identity)).first()[0]
        start = int(top or 0)
    numbered = assign_identity(batch, identity, order_by, seed=start + 1)
    numbered.write.mode("append").parquet(target)
    top = spark.read.parquet(target).agg(F.max(identity)).first()[0]
    return int(top or 0)


def append_orders_in_two_batches_job(spark: SparkSession, data_dir: str, split_date: str = "2020-01-01") -> DataFrame:
    """Order headers appended in two batches (placed before, then from ``split_date``)."""
    pedido = read_table(spark, data_dir, "pedido")
    target = new_work_dir(spark, "tallo-append") + "/pedido"
    first = pedido.where(F.col("fecha_pedido") < F.lit(split_date).cast("date"))
    rest = pedido.where(~(F.col("fecha_pedido") < F.lit(split_date).cast("date")) | F.col("fecha_pedido").isNull())
    for batch in (first, rest):
        append_rows(spark, batch, target, "nuevo_id", ["fecha_pedido", "id_pedido"])
    return spark.read.parquet(target).select("id_pedido", "nuevo_id")


APPEND_ROWS_SQL = """
SELECT id_pedido, row_number() OVER (ORDER BY CASE WHEN fecha_pedido < DATE '2020-01-01' THEN 0 ELSE 1 END,
                                     fecha_pedido, id_pedido) AS nuevo_id
FROM pedido
"""


def quarantine_summary(spark: SparkSession, database: str = "vivero") -> DataFrame:
    """Rejected rows per table and rule code in a loaded database: tabla, regla, filas."""
    q = spark.table(f"{_quote(database)}.{QUARANTINE}")
    codes = q.select("tabla", F.explode(F.split("reasons", ",")).alias("regla"))
    return codes.groupBy("tabla", "regla").agg(F.count(F.lit(1)).alias("filas"))


def quarantine_summary_job(spark: SparkSession, data_dir: str, database: str = "vivero") -> DataFrame:
    """Fully reload the tables, then count the rejected rows per table and rule code."""
    load_database_job(spark, data_dir, database)
    return materialize(quarantine_summary(spark, database))
