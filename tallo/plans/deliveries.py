"""Append deliveries of rows that bring their own ids to a loaded database.

New rows are checked by the rules of a full load.  Their ids must be free, and their parents may be stored or come with
the delivery.  Of the stored tables only keys are read, and of these only the range that the delivery touches, which the
statistics in the files narrow down.  A delivery that comes again, or was stopped between two tables, adds what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..operators.constraints import ERRORS, key_set, reasons
from ..session import new_work_dir
from ..sources.dump import union_all
from ..spec import TableSpec, dependency_order
from .load import QUARANTINE, validate_table


def stored_keys(spark: SparkSession, database: str, table: str, key: str, needed: list[DataFrame]) -> DataFrame:
    """Keys of a stored table between the lowest and the highest of the needed values; all frames have one column."""
    ends = [df.toDF("v").agg(F.min("v").alias("low"), F.max("v").alias("high")).first() for df in needed]
    ends = [e for e in ends if e.low is not None]
    low, high = (min(e.low for e in ends), max(e.high for e in ends)) if ends else (1, 0)
    return spark.table(f"{database}.{table}").where(F.col(key).between(low, high)).select(key)


def append_delivery(spark: SparkSession, delivery: dict[str, DataFrame], database: str,
                    specs: tuple[TableSpec, ...] = retail.TABLES) -> DataFrame:
    """Append the rows that keep all rules: tabla, id and reasons (null if appended) for every delivered row.

    Stored files are not rewritten.  Rejected rows are added to the quarantine.
    """
    folder, accepted, out = new_work_dir(spark, "tallo-delivery"), {}, []
    for spec in dependency_order(list(specs)):
        if spec.name not in delivery:
            continue
        batch, parents = delivery[spec.name], {}
        for fk in spec.parent_keys:
            keys = stored_keys(spark, database, fk.parent, fk.parent_key, [batch.select(fk.column)])
            if fk.parent in accepted:
                keys = keys.unionByName(accepted[fk.parent].select(fk.parent_key))
            parents[fk.column] = key_set(keys, fk.parent_key, fk.column)
        needed = [batch.select(spec.key), *[batch.select(fk.column) for fk in spec.foreign_keys if fk.parent == spec.name]]
        stored = stored_keys(spark, database, spec.name, spec.key, needed)
        validate_table(batch, spec, parents, stored).write.parquet(f"{folder}/{spec.name}")
        judged = spark.read.parquet(f"{folder}/{spec.name}")
        accepted[spec.name] = judged.where(F.size(ERRORS) == 0).select(*spec.column_names)
        rows = accepted[spec.name].repartition(spec.bucket_by) if spec.bucket_by else accepted[spec.name]
        rows.write.insertInto(f"{database}.{spec.name}")
        out.append(judged.select(F.lit(spec.name).alias("tabla"), F.col(spec.key).cast("long").alias("id"),
                                 F.when(F.size(ERRORS) > 0, reasons()).alias("reasons"),
                                 F.to_json(F.struct(*spec.column_names)).alias("fila")))
    judged = union_all(out)
    judged.where("reasons is not null").select("id", "reasons", "fila", "tabla").write.insertInto(f"{database}.{QUARANTINE}")
    return judged.drop("fila")
