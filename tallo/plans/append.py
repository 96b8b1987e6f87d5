"""Append checked batches of insert-script lines to a loaded database.

A full load checks and writes every table.  A daily batch should not: it is numbered after the rows handed out so far,
checked against the stored parents, and added in new files next to the stored ones.

Every batch is first written to a record table, ``<table>_lotes``, with the id and the verdict of each line.  The rows
are appended from that record.  When a run stops part-way, or the same batch comes again, the record is found and only
rows that are not stored yet are added, so each accepted line is stored exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..operators.constraints import ERRORS, check_foreign_key, check_length, key_set, reasons
from ..operators.scan import assign_identity
from ..session import materialize
from ..sources.dump import read_insert_dump, typed_rows
from ..sources.tables import read_table
from ..spec import TableSpec
from .load import QUARANTINE, load_database_job


def record_table(table: str) -> str:
    """Name of the table that records the batches of ``table``; rejected lines stay there with their reasons."""
    return f"{table}_lotes"


def _batch_name(lines: DataFrame) -> str:
    """A name that only the same lines get again, in whatever order they are read."""
    row = lines.agg(F.count("*").alias("n"), F.sum(F.xxhash64("archivo", "linea", "texto").cast("decimal(38,0)"))
                    .alias("h")).first()
    return f"{row.n}_{row.h or 0}"


def highest_id(spark: SparkSession, database: str, spec: TableSpec) -> int:
    """The highest id given to a row of the table so far, rejected rows included; 0 if there is none."""
    ids = [spark.table(f"{database}.{spec.name}").agg(F.max(spec.key).alias("id"))]
    if spark.catalog.tableExists(f"{database}.{QUARANTINE}"):
        ids.append(spark.table(f"{database}.{QUARANTINE}").where(F.col("tabla") == spec.name).agg(F.max("id")))
    if spark.catalog.tableExists(f"{database}.{record_table(spec.name)}"):
        ids.append(spark.table(f"{database}.{record_table(spec.name)}").agg(F.max(spec.key)))
    return max(df.first()[0] or 0 for df in ids)


def _judge(spark: SparkSession, lines: DataFrame, database: str, spec: TableSpec) -> DataFrame:
    """Every line of the batch with its new id, its typed values and the rules it breaks."""
    numbered = materialize(assign_identity(read_insert_dump(lines), spec.key, ["archivo", "linea"],
                                           seed=highest_id(spark, database, spec) + 1))
    typed = check_length(typed_rows(numbered, spec, keep=(spec.key,)), spec.limits)
    for fk in spec.parent_keys:
        parents = spark.table(f"{database}.{fk.parent}").select(fk.parent_key)
        typed = check_foreign_key(typed, fk.column, key_set(parents, fk.parent_key, fk.column, parents.count()))
    broken = numbered.where(F.col("error").isNotNull() | (F.size("valores") != len(spec.value_columns))).select(
        "archivo", "linea", spec.key, F.array(F.coalesce("error", F.lit("count"))).alias(ERRORS))
    judged = typed.unionByName(broken, allowMissingColumns=True)
    return judged.select("archivo", "linea", *spec.column_names, reasons().alias("reasons"))


def append_checked(spark: SparkSession, lines: DataFrame, database: str, spec: TableSpec) -> DataFrame:
    """Append the lines of a batch that keep all rules; every line with its id and ``aceptada``.

    ``lines`` has archivo, linea and texto; insert lines of other tables are ignored.  Lines are numbered by file and
    line after the highest id given so far, rejected ones too.  Stored files are not rewritten.  A table that refers to
    itself needs the order of a full load and is refused.
    """
    if spec.self_reference is not None:
        raise ValueError(f"{spec.name} refers to itself; load it as a whole")
    parsed = read_insert_dump(lines).where(F.col("tabla") == spec.name).select("archivo", "linea").distinct()
    batch = materialize(lines.select("archivo", "linea", "texto").join(parsed, ["archivo", "linea"], "left_semi"))
    name, record = _batch_name(batch), f"{database}.{record_table(spec.name)}"
    if not spark.catalog.tableExists(record) or spark.table(record).where(F.col("lote") == name).isEmpty():
        _judge(spark, batch, database, spec).withColumn("lote", F.lit(name)) \
            .write.mode("append").partitionBy("lote").format("parquet").saveAsTable(record)
    judged = spark.table(record).where(F.col("lote") == name)
    first = judged.agg(F.min(spec.key)).first()[0]
    stored = spark.table(f"{database}.{spec.name}").where(F.col(spec.key) >= F.lit(first)).select(spec.key)
    new = judged.where("reasons = ''").join(stored, spec.key, "left_anti").select(*spec.column_names)
    if spec.bucket_by:
        new = new.repartition(spec.bucket_by)
    new.write.insertInto(f"{database}.{spec.name}")
    return judged.select("archivo", "linea", spec.key, (F.col("reasons") == "").alias("aceptada"))


def append_checked_order_lines_job(spark: SparkSession, data_dir: str, database: str = "vivero") -> DataFrame:
    """Load the database, then append the order lines found in the insert scripts."""
    load_database_job(spark, data_dir, database)
    lines = read_table(spark, data_dir, "volcado_sql")
    return materialize(append_checked(spark, lines, database, retail.BY_NAME["detalle_pedido"]))
