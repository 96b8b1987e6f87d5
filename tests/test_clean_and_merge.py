"""Cleaned loads, scripts taken over into a database, statements over several lines, and the sales star schema.

All business rows and scripts here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from oracle import assert_same
from tallo import retail
from tallo.plans.clean_load import clean_tables
from tallo.plans.load import load_tables
from tallo.plans.merge_scripts import REJECTED, merge_scripts
from tallo.plans.sales_mart import BUILD_SALES_MART_SQL, build_sales_mart_job

DAY = dt.date(2020, 5, 1)
LINES = "archivo string, linea long, texto string"


def table(spark, name, rows):
    """Rows given as {column: value}; required columns that are left out get a plain value."""
    spec = retail.BY_NAME[name]
    plain = {"string": "x", "date": DAY, "decimal": Decimal(1)}
    filled = [tuple(row.get(c.name, None if c.nullable else plain.get(c.dtype.typeName(), 1)) for c in spec.columns)
              for row in rows]
    return spark.createDataFrame(filled, spec.schema())


def office(i, code="A"):
    return {"id_oficina": i, "descripcion": code}


@pytest.fixture
def shop(spark):
    customers = [{"id_cliente": 1, "nombre_cliente": "Jardín  Sur ", "pais": "SPAIN"},
                 {"id_cliente": 2, "nombre_cliente": "JardÃ­n Sur", "pais": " spain"},
                 {"id_cliente": 3, "nombre_cliente": "Otro", "pais": "Narnia", "region": " "}]
    orders = [{"id_pedido": 10, "id_cliente": 1, "estado": "entregado "}, {"id_pedido": 11, "id_cliente": 2, "estado": "Entregado"},
              {"id_pedido": 12, "id_cliente": 9, "estado": "Otro"}]
    line = {"id_detalle_pedido": 5, "id_pedido": 11, "id_producto": 1}
    payment = {"id_pago": 7, "id_cliente": 2, "forma_pago": "PAYPAL"}
    return {"oficina": table(spark, "oficina", [office(1)]), "empleado": table(spark, "empleado", [{"id_empleado": 1}]),
            "categoria_producto": table(spark, "categoria_producto", [{"id_categoria": 1}]),
            "cliente": table(spark, "cliente", customers),
            "producto": table(spark, "producto", [{"id_producto": 1, "nombre": 'Pala 5\\\\"', "codigo_producto": " "}]),
            "pedido": table(spark, "pedido", orders), "detalle_pedido": table(spark, "detalle_pedido", [line, line]),
            "pago": table(spark, "pago", [payment, payment])}


def test_orders_follow_merged_customers_and_merge_too(spark, shop):
    """Customers 1 and 2 are equal once cleaned, so their orders are equal once moved, and the line moves twice."""
    out = clean_tables(shop, spark.createDataFrame([("spain", "España")], "alias string, pais string"))
    assert [tuple(r) for r in out["cliente"].select("id_cliente", "nombre_cliente", "pais", "region").orderBy("id_cliente").collect()] \
        == [(1, "Jardín Sur", "España", None), (3, "Otro", "Narnia", None)]
    assert [tuple(r) for r in out["pedido"].select("id_pedido", "id_cliente", "estado").orderBy("id_pedido").collect()] == [
        (10, 1, "Entregado"), (12, 9, "Otro")]
    assert [tuple(r) for r in out["detalle_pedido"].select("id_detalle_pedido", "id_pedido").collect()] == [(5, 10)]
    assert [tuple(r) for r in out["pago"].select("id_pago", "id_cliente", "forma_pago").collect()] == [(7, 1, "PayPal")]
    assert tuple(out["producto"].select("nombre", "codigo_producto").first()) == ('Pala 5"', "")


def test_scripts_are_taken_over_once(spark):
    specs = (retail.OFICINA, retail.EMPLEADO)
    stored = {"oficina": table(spark, "oficina", [office(1), office(8, "far too long a code")]),
              "empleado": table(spark, "empleado", [{"id_empleado": 4, "id_oficina": 1}])}
    load_tables(spark, stored, "merge_db", specs=specs)
    office_line = "INSERT INTO oficina VALUES ('{}','c','p',NULL,'1','2','3',NULL);"
    person = "INSERT INTO empleado VALUES ('n','a',NULL,'1','e',{},{},NULL);"
    first = [office_line.format("a1"), "INSERT INTO oficina VALUES ('broken);", office_line.format("a3"),
             person.format(3, "NULL"), person.format(1, 1), person.format(2, "NULL")]
    second = [office_line.format("b1"), person.format(1, "NULL")]
    lines = spark.createDataFrame([(f, i + 1, t) for f, ls in (("b.sql", second), ("a.sql", first)) for i, t in enumerate(ls)], LINES)
    expected = {("oficina", 9, None, None), ("oficina", 11, None, None), ("oficina", 12, None, None), ("empleado", 5, 11, None),
                ("empleado", 6, 9, 5), ("empleado", 8, 12, None)}
    for _ in range(2):
        found = merge_scripts(spark, lines, "merge_db", specs).collect()
        assert {(r.tabla, r.id) for r in found} == {e[:2] for e in expected}
        assert sorted(r.id_oficina for r in spark.table("merge_db.oficina").collect()) == [1, 9, 11, 12]
        people = spark.table("merge_db.empleado").where("id_empleado > 4").select("id_empleado", "id_oficina", "id_jefe").collect()
        assert sorted(("empleado", *r) for r in people) == sorted((e for e in expected if e[0] == "empleado"), key=str)
        assert sorted((r.archivo, r.linea) for r in spark.table(f"merge_db.{REJECTED}").collect()) == [("a.sql", 2), ("a.sql", 6)]
    third = spark.createDataFrame([("a.sql", 1, office_line.format("c1"))], LINES)
    assert [r.id for r in merge_scripts(spark, third, "merge_db", specs).collect()] == [13]


def test_sales_mart(spark):
    folder = os.path.join(data_root(), "sf0.001")
    facts = build_sales_mart_job(spark, folder)
    assert_same(facts, folder, BUILD_SALES_MART_SQL)
    days = spark.table("vivero_ventas.dim_calendario")
    assert days.count() == days.agg(F.datediff(F.max("fecha"), F.min("fecha"))).first()[0] + 1
    for column, dimension in (("fecha", "calendario"), ("id_cliente", "cliente"), ("id_oficina", "oficina"), ("id_producto", "producto")):
        members = spark.table(f"vivero_ventas.dim_{dimension}")
        assert members.count() == members.select(column).distinct().count()
        assert facts.where(F.col(column).isNotNull()).join(members, column, "left_anti").isEmpty()
