"""Laws: dump rendering reads back losslessly, loads are repeatable, failed loads write nothing."""

from __future__ import annotations

import os

import pytest
from conftest import data_root

from tallo import retail
from tallo.plans.load import LoadStopped, load_tables
from tallo.sources.tables import read_table


@pytest.fixture(scope="module")
def small(spark):
    d = os.path.join(data_root(), "sf0.001")
    return {n: read_table(spark, d, n) for n in retail.TABLE_NAMES}


def test_load_is_repeatable_and_resumes(spark, small):
    first = sorted(tuple(r) for r in load_tables(spark, small, "rt_db").collect())
    snapshot = {n: spark.table(f"rt_db.{n}").count() for n in retail.TABLE_NAMES}
    with pytest.raises(LoadStopped):
        load_tables(spark, small, "rt_db2", stop_after="cliente")
    assert not spark.catalog.tableExists("rt_db2.cliente")  # nobody sees half a load
    resumed = sorted(tuple(r) for r in load_tables(spark, small, "rt_db2").collect())
    assert resumed == first
    assert {n: spark.table(f"rt_db2.{n}").count() for n in retail.TABLE_NAMES} == snapshot
    q1 = sorted(tuple(r) for r in spark.table("rt_db.cuarentena").select("tabla", "id", "reasons").collect())
    q2 = sorted(tuple(r) for r in spark.table("rt_db2.cuarentena").select("tabla", "id", "reasons").collect())
    assert q1 == q2
    per_table = {r.tabla: r["count"] for r in spark.table("rt_db.cuarentena").groupBy("tabla").count().collect()}
    for name, (acc, rej) in {r[0]: (r[1], r[2]) for r in first}.items():
        assert acc + rej == small[name].count()
        assert per_table.get(name, 0) == rej


def test_fail_mode_writes_nothing(spark, small):
    report = load_tables(spark, small, "fail_db", on_error="fail").collect()
    assert any(r.rechazadas > 0 for r in report)
    assert not spark.catalog.databaseExists("fail_db")


def test_rejection_cascades_to_grandchildren(spark):
    oficina = spark.createDataFrame([(1, "OF-1", "Madrid", "España", None, "28001", "1", "Calle 1", None),
                                     (2, "CODE-TOO-LONG", "Lugo", "España", None, "27001", "2", "Calle 2", None)],
                                    retail.OFICINA.schema())
    empleado = spark.createDataFrame([(1, "Ana", "Ruiz", None, "1", "a@x", 1, None, None),
                                      (2, "Luis", "Paz", None, "2", "l@x", 2, 1, None),
                                      (3, "Eva", "Sol", None, "3", "e@x", 1, 2, None)], retail.EMPLEADO.schema())
    report = {r.tabla: (r.aceptadas, r.rechazadas)
              for r in load_tables(spark, {"oficina": oficina, "empleado": empleado}, "cascade_db").collect()}
    assert report == {"oficina": (1, 1), "empleado": (1, 2)}
    reasons = {r.id: r.reasons for r in spark.table("cascade_db.cuarentena").where("tabla = 'empleado'").collect()}
    assert reasons == {2: "fk:id_oficina", 3: "fk:id_jefe"}


def test_bucketed_load_joins_orders_and_lines_without_shuffle(spark, small):
    load_tables(spark, small, "bucket_db", buckets=4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("bucket_db.detalle_pedido").join(spark.table("bucket_db.pedido"), "id_pedido")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == spark.table("bucket_db.detalle_pedido").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_load_fills_omitted_optional_columns(spark):
    # invented categories from a source that has no description or image columns
    partial = spark.createDataFrame([(1, "Semillas"), (2, "Macetas")], "id_categoria long, desc_categoria string")
    report = {r.tabla: (r.aceptadas, r.rechazadas)
              for r in load_tables(spark, {"categoria_producto": partial}, "defaults_db").collect()}
    assert report == {"categoria_producto": (2, 0)}
    stored = spark.table("defaults_db.categoria_producto").orderBy("id_categoria").collect()
    assert [(r.id_categoria, r.desc_categoria, r.descripcion_texto, r.imagen) for r in stored] == [
        (1, "Semillas", None, None), (2, "Macetas", None, None)]


def test_report_over_bucketed_database_does_not_reshuffle_lines(spark, small):
    from tallo.plans.reports import revenue_by_category_month, revenue_by_category_month_from_database

    load_tables(spark, small, "bucket_report_db", buckets=4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = revenue_by_category_month_from_database(spark, "bucket_report_db")
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(id_pedido" not in plan
        t = {n: spark.table(f"bucket_report_db.{n}") for n in ("detalle_pedido", "pedido", "producto")}
        expected = sorted(tuple(r) for r in revenue_by_category_month(t["detalle_pedido"], t["pedido"],
                                                                      t["producto"]).collect())
        assert sorted(tuple(r) for r in df.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
