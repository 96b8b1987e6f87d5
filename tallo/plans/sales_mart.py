"""A star schema for sales: order lines as facts, with customers, products, offices and a calendar as dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import line_amount
from ..operators.constraints import key_set
from ..operators.dedup import canonical_keys
from ..operators.standardize import standardize_values
from ..session import materialize
from ..sources.tables import read_tables
from .load import publish_tables
from .relations import CUSTOMER_MATCH

SOURCES = ("oficina", "empleado", "categoria_producto", "cliente", "producto", "pedido", "detalle_pedido", "alias_pais")
UNKNOWN = 0
FACTS = "hechos_venta"


def _with_unknown(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add the member that facts without a known one point to."""
    unknown = df.sparkSession.range(1).select(F.lit(UNKNOWN).cast("long").alias(key), F.lit("desconocido").alias(name))
    return df.unionByName(unknown, allowMissingColumns=True)


def _known(column: str) -> Column:
    return F.coalesce(column, F.lit(UNKNOWN)).cast("long").alias(column)


def customer_offices(cliente: DataFrame, empleado: DataFrame, oficina: DataFrame) -> DataFrame:
    """Every customer with its survivor among repeated ones and the office of the survivor's representative."""
    survivor = canonical_keys(cliente, "id_cliente", CUSTOMER_MATCH)
    reps = empleado.dropDuplicates(["id_empleado"]).select(F.col("id_empleado").alias("id_empleado_rep_ventas"), "id_oficina") \
        .join(oficina.select("id_oficina").distinct(), "id_oficina", "left_semi")
    office = cliente.dropDuplicates(["id_cliente"]).join(reps, "id_empleado_rep_ventas", "left").select(
        F.col("id_cliente").alias("id_canonico"), "id_oficina")
    return survivor.join(office, "id_canonico", "left")


def sales_facts(tables: dict[str, DataFrame], customers: DataFrame) -> DataFrame:
    """One row per order line; orders are joined to their customer first, so the lines are shuffled once, by order."""
    orders = tables["pedido"].dropDuplicates(["id_pedido"]).select("id_pedido", F.col("fecha_pedido").alias("fecha"), "id_cliente") \
        .join(customers, "id_cliente", "left").select("id_pedido", "fecha", F.col("id_canonico").alias("id_cliente"), "id_oficina")
    products = key_set(tables["producto"], "id_producto", "id_producto", tables["producto"].count())
    # Copies of a line name the same order, so this needs no other partitioning than the join.
    lines = tables["detalle_pedido"].repartition("id_pedido").dropDuplicates(["id_pedido", "id_detalle_pedido"])
    return lines.join(orders, "id_pedido", "left").join(products, "id_producto", "left").select(
        "id_detalle_pedido", "id_pedido", "fecha", _known("id_cliente"), _known("id_oficina"),
        F.when(F.col("_found_id_producto"), F.col("id_producto")).otherwise(UNKNOWN).cast("long").alias("id_producto"),
        "cantidad", line_amount().alias("importe"))


def calendar(dates: DataFrame, column: str) -> DataFrame:
    """Every day from the first to the last date, without gaps; no rows if there is no date."""
    span = dates.agg(F.min(column).alias("a"), F.max(column).alias("b")).where("a is not null")
    day = span.select(F.explode(F.sequence("a", "b")).alias("fecha"))
    return day.select("fecha", F.year("fecha").alias("anio"), F.quarter("fecha").alias("trimestre"), F.month("fecha").alias("mes"),
                      F.dayofmonth("fecha").alias("dia"), F.weekday("fecha").alias("dia_semana"))


def build_sales_mart(spark: SparkSession, tables: dict[str, DataFrame], database: str = "vivero_ventas") -> DataFrame:
    """Write the star schema to a database of its own and return its facts.

    Orders count whatever their status.  A customer, office or product that is missing, or lies behind a missing row, is
    member 0.  The date of a line without order is null.
    """
    customers = materialize(customer_offices(tables["cliente"], tables["empleado"], tables["oficina"]))
    survivors = customers.where("id_cliente = id_canonico").select("id_cliente")
    cliente = standardize_values(tables["cliente"].dropDuplicates(["id_cliente"]).join(survivors, "id_cliente", "left_semi"),
                                 "pais", tables["alias_pais"]).select("id_cliente", "nombre_cliente", "ciudad", "region", "pais")
    names = tables["categoria_producto"].dropDuplicates(["id_categoria"]).select(
        F.col("id_categoria").alias("categoria"), "desc_categoria")
    producto = tables["producto"].dropDuplicates(["id_producto"]).join(names, "categoria", "left").select(
        "id_producto", "codigo_producto", "nombre", "proveedor", "desc_categoria")
    oficina = tables["oficina"].dropDuplicates(["id_oficina"]).select("id_oficina", "descripcion", "ciudad", "pais")
    publish_tables(spark, database, {
        "dim_cliente": _with_unknown(cliente, "id_cliente", "nombre_cliente"),
        "dim_producto": _with_unknown(producto, "id_producto", "nombre"),
        "dim_oficina": _with_unknown(oficina, "id_oficina", "descripcion"),
        "dim_calendario": calendar(tables["pedido"], "fecha_pedido"),
        FACTS: sales_facts(tables, customers)})
    return spark.table(f"{database}.{FACTS}")


BUILD_SALES_MART_SQL = f"""
WITH groups AS (SELECT min(id_cliente) AS id_canonico, {", ".join(CUSTOMER_MATCH)} FROM cliente GROUP BY ALL),
m AS (SELECT c.id_cliente, g.id_canonico, o.id_oficina FROM cliente c JOIN groups g ON
      {" AND ".join(f"c.{x} IS NOT DISTINCT FROM g.{x}" for x in CUSTOMER_MATCH)}
      LEFT JOIN empleado e ON e.id_empleado = c.id_empleado_rep_ventas LEFT JOIN oficina o ON o.id_oficina = e.id_oficina)
SELECT d.id_detalle_pedido, d.id_pedido, p.fecha_pedido AS fecha, coalesce(m.id_canonico, 0) AS id_cliente,
       coalesce(m.id_oficina, 0) AS id_oficina, coalesce(r.id_producto, 0) AS id_producto, d.cantidad,
       CAST(d.cantidad * d.precio_unidad AS DECIMAL(26,2)) AS importe
FROM (SELECT DISTINCT * FROM detalle_pedido) d LEFT JOIN pedido p ON p.id_pedido = d.id_pedido
LEFT JOIN m ON m.id_cliente = p.id_cliente LEFT JOIN producto r ON r.id_producto = d.id_producto
"""


def build_sales_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the tables of a folder."""
    return build_sales_mart(spark, read_tables(spark, data_dir, SOURCES))
