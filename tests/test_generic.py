"""Generic operators agree with the jobs built for the order-entry tables."""

from __future__ import annotations

import os

from conftest import data_root
from pyspark.sql import functions as F

from tallo import retail
from tallo.plans.reports import revenue_by_category_month
from tallo.plans.sales import sales_summary, unique_lines
from tallo.sources.tables import read_table

SMALL = os.path.join(data_root(), "odd")


def _tables(spark):
    return {n: read_table(spark, SMALL, n) for n in retail.TABLE_NAMES}


def test_sales_summary_matches_the_flagship(spark):
    t = _tables(spark)
    lines = unique_lines(t["detalle_pedido"]).join(
        t["pedido"].select("id_pedido", F.year("fecha_pedido").cast("int").alias("order_year"),
                           F.month("fecha_pedido").cast("int").alias("order_month")), "id_pedido") \
        .join(t["producto"].select("id_producto", F.col("categoria").alias("category")), "id_producto")
    got = sorted(tuple(r) for r in sales_summary(lines, ["category", "order_year", "order_month"]).collect())
    exp = sorted(tuple(r) for r in revenue_by_category_month(t["detalle_pedido"], t["pedido"], t["producto"]).collect())
    assert got == exp
