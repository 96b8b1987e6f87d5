"""Take the rows of insert scripts over into a loaded database, moving their ids so that nothing collides.

Every script numbers its rows from 1.  A row keeps its number within the script and moves by an offset for its script
and table; its foreign keys move by the offsets of the tables they point to.  The offsets are recorded before any row is
appended.  A run that was stopped, or comes again with the same scripts, finds them, and adds only what is not stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..operators.scan import ordered_scan
from ..session import materialize, new_work_dir
from ..sources.dump import render_rows, union_all
from ..sources.tables import read_table
from ..spec import TableSpec, dependency_order
from .append import highest_id
from .dump_jobs import load_scripts
from .load import load_database_job

RECORD = "guiones_incorporados"
REJECTED = "guiones_rechazados"


def _script_marks(lines: DataFrame) -> DataFrame:
    """A mark for every script that only the same lines get again."""
    return lines.groupBy("archivo").agg(F.concat_ws("_", F.count("*"), F.sum(
        F.xxhash64("linea", "texto").cast("decimal(38,0)"))).alias("marca"))


def _new_offsets(spark: SparkSession, counts: DataFrame, database: str, specs: tuple[TableSpec, ...]) -> DataFrame:
    """marca, archivo, tabla, desplazamiento and ultimo (highest id that the script can use), for new scripts."""
    record = spark.table(f"{database}.{RECORD}")
    taken = {r.tabla: r.top for r in record.groupBy("tabla").agg(F.max("ultimo").alias("top")).collect()}
    base = F.create_map(*[F.lit(x) for s in specs for x in (s.name, max(highest_id(spark, database, s), taken.get(s.name, 0)))])
    new = counts.join(record.select("marca", "archivo").distinct(), ["marca", "archivo"], "left_anti")
    placed = ordered_scan(new, ["archivo"], ["tabla"], sums=["filas"])
    last = base[F.col("tabla")] + F.col("filas_acc")
    return placed.select("marca", "archivo", "tabla", (last - F.col("filas")).alias("desplazamiento"), last.alias("ultimo"))


def merge_scripts(spark: SparkSession, lines: DataFrame, database: str,
                  specs: tuple[TableSpec, ...] = retail.TABLES) -> DataFrame:
    """Append the accepted rows of every script: tabla, id, archivo and texto (the stored row as an insert statement).

    ``lines`` has archivo, linea and texto.  Each script is checked on its own.  Rejected lines go to a table of their
    own with file, line and reasons.  Stored files are not rewritten.
    """
    staged = new_work_dir(spark, "tallo-merge-scripts")
    marks = materialize(_script_marks(lines))
    counts = load_scripts(lines, staged, specs).join(marks, "archivo").select(
        "marca", "archivo", "tabla", (F.col("aceptadas") + F.col("rechazadas")).alias("filas"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{RECORD} (marca STRING, archivo STRING, tabla STRING, "
              "desplazamiento BIGINT, ultimo BIGINT) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{REJECTED} (marca STRING, archivo STRING, linea BIGINT, tabla STRING, "
              "reasons STRING) USING parquet")
    materialize(_new_offsets(spark, counts, database, specs)).coalesce(1).write.insertInto(f"{database}.{RECORD}")

    offsets = spark.table(f"{database}.{RECORD}").join(marks, ["marca", "archivo"], "left_semi").groupBy("archivo") \
        .pivot("tabla", [s.name for s in specs]).agg(F.first("desplazamiento"))
    offsets = materialize(offsets.select("archivo", *[F.col(s.name).alias(f"_{s.name}") for s in specs]))
    out = []
    for spec in dependency_order(list(specs)):
        moved = {fk.column: (F.col(fk.column) + F.col(f"_{fk.parent}")).cast(spec.column(fk.column).dtype)
                 for fk in spec.foreign_keys}
        rows = spark.read.parquet(f"{staged}/{spec.name}").join(offsets, "archivo").withColumns(
            {spec.key: F.col("id") + F.col(f"_{spec.name}"), **moved}).select("archivo", *spec.column_names)
        first = offsets.agg(F.min(f"_{spec.name}")).first()[0] or 0
        stored = spark.table(f"{database}.{spec.name}").where(F.col(spec.key) > F.lit(first)).select(spec.key)
        new = rows.join(stored, spec.key, "left_anti").select(*spec.column_names)
        (new.repartition(spec.bucket_by) if spec.bucket_by else new).write.insertInto(f"{database}.{spec.name}")
        out.append(rows.select(F.lit(spec.name).alias("tabla"), F.col(spec.key).alias("id"), "archivo",
                               render_rows(spec).alias("texto")))
    known = spark.table(f"{database}.{REJECTED}").select("marca", "archivo", "linea")
    materialize(spark.read.parquet(f"{staged}/cuarentena").join(marks, "archivo").join(
        known, ["marca", "archivo", "linea"], "left_anti").select("marca", "archivo", "linea", "tabla", "reasons")) \
        .write.insertInto(f"{database}.{REJECTED}")
    return union_all(out)


def merge_scripts_job(spark: SparkSession, data_dir: str, database: str = "vivero") -> DataFrame:
    """Load the database from a folder of tables, then take over the scripts of the same folder."""
    load_database_job(spark, data_dir, database)
    return merge_scripts(spark, read_table(spark, data_dir, "volcado_sql"), database)
