"""Shared building blocks of the sales reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import line_amount
from ..functions.status import not_rejected

LINE_COLUMNS = ["id_detalle_pedido", "id_pedido", "id_producto", "cantidad", "precio_unidad"]
LINES_PER_TASK = 500_000  # a task that de-duplicates, joins and sums lines needs some 500 bytes for each


def by_order(lines: DataFrame) -> DataFrame:
    """Order lines hash-partitioned by order, into more parts the more lines there are.

    With a fixed number of parts the memory of each task would grow with the table.
    """
    parts = math.ceil(lines.count() / LINES_PER_TASK)
    if parts <= 1:
        return lines.repartition("id_pedido")
    return lines.repartition(max(parts, lines.sparkSession.sparkContext.defaultParallelism), "id_pedido")


def unique_lines(detalle: DataFrame, clustered: bool = False) -> DataFrame:
    """Order lines counted once per id_detalle_pedido, with their amount.

    Re-delivered lines are identical copies.  The lines are hash-partitioned
    by order first, so the de-duplication and the join to the order headers
    that usually follows share one shuffle.  ``clustered`` says the lines
    already come clustered by order (a table bucketed by id_pedido), and then
    no shuffle is added at all.
    """
    lines = detalle.select(*LINE_COLUMNS)
    if not clustered:
        lines = by_order(lines)
    return lines.dropDuplicates(["id_pedido", "id_detalle_pedido"]).withColumn("importe", line_amount())


def live_orders(pedido: DataFrame, *columns: str) -> DataFrame:
    """Order headers whose status is not rejected."""
    return pedido.where(not_rejected("estado")).select("id_pedido", *columns)


def billed_lines(detalle: DataFrame, pedido: DataFrame, *order_columns: str) -> DataFrame:
    """Unique lines of existing, non-rejected orders, with chosen order columns."""
    return unique_lines(detalle).join(live_orders(pedido, *order_columns), "id_pedido")


def order_amounts(detalle: DataFrame) -> DataFrame:
    """Per id_pedido of the lines: distinct lines, units and amount."""
    return unique_lines(detalle).groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.sum("cantidad").cast("long").alias("unidades"),
        F.sum("importe").alias("importe"),
    )


def sales_summary(lines: DataFrame, by: list, order: str = "id_pedido", quantity: str = "cantidad",
                  amount: str = "importe") -> DataFrame:
    """Orders, units and revenue per group of ``by`` columns or expressions.

    Lines are first summed per (group, order), then counted per group, so the
    distinct order count needs no distinct aggregate over the whole table.
    """
    per_order = lines.groupBy(*by, order).agg(F.sum(quantity).alias("_u"), F.sum(amount).alias("_a"))
    keys = [c for c in per_order.columns if c not in (order, "_u", "_a")]
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("_u").cast("long").alias("unidades"),
        F.sum("_a").cast("decimal(38,2)").alias("importe"))
