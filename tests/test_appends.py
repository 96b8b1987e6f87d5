"""Checked appends to a loaded database, and numbered lines of script files."""

from __future__ import annotations

import os

import pytest

from tallo import retail
from tallo.plans.append import append_checked, record_table
from tallo.plans.load import reset_database

LINES = retail.BY_NAME["detalle_pedido"]


def batch(spark, *texts):
    return spark.createDataFrame([("a.sql", i, t) for i, t in enumerate(texts, 1)], "archivo string, linea long, texto string")


@pytest.fixture
def database(spark):
    """Two orders, one product and one order line with id 7; all values are made up for the test."""
    reset_database(spark, "anexos")
    spark.sql("INSERT INTO anexos.pedido (id_pedido) VALUES (1), (2)")
    spark.sql("INSERT INTO anexos.producto (id_producto) VALUES (5)")
    spark.sql("INSERT INTO anexos.detalle_pedido VALUES (7, 1, 5, 1, 2.50, 1)")
    return "anexos"


def test_a_batch_is_numbered_checked_and_appended_once(spark, database):
    lines = batch(
        spark, "-- a comment", "INSERT INTO detalle_pedido VALUES (1,5,3,1.50,2);\r",
        "INSERT INTO detalle_pedido VALUES (9,5,3,1.50,2);", "INSERT INTO detalle_pedido VALUES (1,5,3);",
        "INSERT INTO pago VALUES (1);", "INSERT INTO detalle_pedido VALUES (1,5,NULL,1.50,2);",
        "INSERT INTO detalle_pedido VALUES (1,'5,3,1.50,2);", "INSERT INTO detalle_pedido VALUES (2,5,3,1.50,40000);",
        "INSERT INTO detalle_pedido VALUES (2,5,3,1.50,1);")
    want = [(2, 8, True), (3, 9, False), (4, 10, False), (6, 11, False), (7, 12, False), (8, 13, False), (9, 14, True)]
    files = set(spark.table("anexos.detalle_pedido").inputFiles())
    for _ in range(2):
        got = append_checked(spark, lines, database, LINES)
        assert sorted((r.linea, r.id_detalle_pedido, r.aceptada) for r in got.collect()) == want
        assert sorted(r[0] for r in spark.table("anexos.detalle_pedido").select("id_detalle_pedido").collect()) == [7, 8, 14]
    assert files <= set(spark.table("anexos.detalle_pedido").inputFiles())
    reasons = {r.linea: r.reasons for r in spark.table(f"anexos.{record_table('detalle_pedido')}").collect()}
    assert reasons == {2: "", 3: "fk:id_pedido", 4: "count", 6: "not_null:cantidad", 7: "syntax",
                       8: "type:numero_linea", 9: ""}
    later = append_checked(spark, batch(spark, "INSERT INTO detalle_pedido VALUES (2,5,1,1,1);"), database, LINES).collect()
    assert [(r.id_detalle_pedido, r.aceptada) for r in later] == [(15, True)]


def test_a_stopped_append_is_completed(spark, database):
    lines = batch(spark, *["INSERT INTO detalle_pedido VALUES (1,5,3,1.50,2);"] * 3)
    append_checked(spark, lines, database, LINES)
    kept = spark.table("anexos.detalle_pedido").where("id_detalle_pedido <> 9").collect()
    spark.createDataFrame(kept, LINES.schema()).write.insertInto("anexos.detalle_pedido", overwrite=True)
    append_checked(spark, lines, database, LINES)
    assert sorted(r.id_detalle_pedido for r in spark.table("anexos.detalle_pedido").collect()) == [7, 8, 9, 10]


def test_an_empty_batch_adds_nothing(spark, database):
    assert append_checked(spark, batch(spark, "-- nothing"), database, LINES).count() == 0
    assert spark.table("anexos.detalle_pedido").count() == 1
