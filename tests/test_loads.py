"""Loads that are stopped, by another application too, and what readers see meanwhile."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from conftest import data_root
from tallo import retail
from tallo.plans import load
from tallo.plans.load import LoadStopped, load_tables
from tallo.sources.tables import read_table

STOPPED_LOAD = """
import sys
from tallo import retail
from tallo.plans.load import load_tables
from tallo.session import build_session
from tallo.sources.tables import read_table
warehouse, folder = sys.argv[1:]
spark = build_session("local[2]", **{"spark.sql.warehouse.dir": warehouse, "spark.sql.shuffle.partitions": "4"})
load_tables(spark, {n: read_table(spark, folder, n) for n in retail.TABLE_NAMES}, "killed_db", stop_after="producto")
"""


@pytest.fixture
def tables(spark):
    return {n: read_table(spark, os.path.join(data_root(), "sf0.001"), n) for n in retail.TABLE_NAMES}


def report(df):
    return {r.tabla: (r.aceptadas, r.rechazadas) for r in df.collect()}


def test_load_resumes_in_another_application(spark, tables, monkeypatch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", STOPPED_LOAD, spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"),
                          os.path.join(data_root(), "sf0.001")], capture_output=True, text=True,
                         env={**os.environ, "PYTHONPATH": root})
    assert "LoadStopped" in run.stderr
    with monkeypatch.context() as patch:
        patch.setattr(load, "stage_tables", lambda *a: pytest.fail("checked all tables again"))
        resumed = report(load_tables(spark, tables, "killed_db"))
    assert resumed == report(load_tables(spark, tables, "whole_db"))
    for name in retail.TABLE_NAMES:
        assert spark.table(f"killed_db.{name}").exceptAll(spark.table(f"whole_db.{name}")).isEmpty()
        assert spark.table(f"killed_db.{name}").count() == resumed[name][0]


def test_filtered_input_starts_afresh(spark, tables):
    with pytest.raises(LoadStopped):
        load_tables(spark, tables, "filter_db", stop_after="cliente")
    few = {**tables, "cliente": tables["cliente"].where("id_cliente <= 3")}
    assert sum(report(load_tables(spark, few, "filter_db"))["cliente"]) == 3
    assert spark.table("filter_db.cliente").where("id_cliente > 3").isEmpty()


def test_readers_keep_the_old_tables_until_the_end(spark, tables):
    few = {**tables, "pedido": tables["pedido"].where("id_pedido <= 50")}
    load_tables(spark, few, "reader_db")
    spark.sql("CREATE TABLE reader_db.otra (id INT) USING parquet")
    before = {n: spark.table(f"reader_db.{n}").count() for n in retail.TABLE_NAMES}
    with pytest.raises(LoadStopped):
        load_tables(spark, tables, "reader_db", stop_after="pago")
    assert {n: spark.table(f"reader_db.{n}").count() for n in retail.TABLE_NAMES} == before
    done = report(load_tables(spark, tables, "reader_db"))
    assert {n: spark.table(f"reader_db.{n}").count() for n in retail.TABLE_NAMES} == {n: c[0] for n, c in done.items()}
    assert sorted(t.name for t in spark.catalog.listTables("reader_db")) == sorted([*retail.TABLE_NAMES, "cuarentena"])


def test_failed_load_keeps_the_old_rows(spark, tables):
    load_tables(spark, tables, "strict_db")
    before = spark.table("strict_db.pedido").count()
    load_tables(spark, {**tables, "pedido": tables["pedido"].where("id_pedido > 40")}, "strict_db", on_error="fail")
    assert spark.table("strict_db.pedido").count() == before
