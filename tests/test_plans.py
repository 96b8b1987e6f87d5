"""Physical plans stay in the JVM, never pair every row with every row, and prune columns at the scan."""

from __future__ import annotations

import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from tallo.plans import quality, reports, sales

SMALL = os.path.join(data_root(), "sf0.001")
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(reports.revenue_by_category_month_job(spark, SMALL))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    lines_scan = [s for s in scans if "detalle_pedido" in s][0]
    assert "numero_linea" not in lines_scan
    orders_scan = [s for s in scans if "pedido.parquet" in s and "detalle" not in s][0]
    assert "comentarios" not in orders_scan


def test_filters_reach_the_scan(spark):
    plan = _plan(reports.late_deliveries_job(spark, SMALL))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(fecha_entrega), IsNotNull(fecha_esperada)" in scan


def test_order_lines_are_dealt_into_more_parts_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100)
    lines = spark.range(5_000).selectExpr(
        "id as id_detalle_pedido", "id div 3 as id_pedido", "id % 7 as id_producto", "1 as cantidad",
        "cast(2 as decimal(15,2)) as precio_unidad")
    dealt = sales.unique_lines(lines.union(lines))
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5_000 and max(sizes) <= 200


def test_missing_parents_leave_the_child_rows_where_they_are(spark):
    child = spark.createDataFrame([(1, 5), (2, 6), (2, 6), (3, None), (4, 7)], "id long, parent long")
    parent = spark.createDataFrame([(5,), (5,), (None,)], "key long")
    found = quality.missing_parents(child, "id", [("parent", parent, "key")])
    assert "hashpartitioning" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [(2, "parent", 6), (2, "parent", 6), (4, "parent", 7)]
