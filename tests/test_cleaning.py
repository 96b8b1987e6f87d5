"""Cleaning, encoding repair, size parsing and country mapping on invented values."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallo.functions.sizes import size_bounds
from tallo.functions.text import clean_text, repair_double_utf8
from tallo.operators.standardize import standardize_values


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select(expr(F.col("v")).alias("o")).orderBy("i").collect()]


def test_clean_text_rules_and_idempotence(spark):
    values = ["  a  b ", 'dice \\"hola\\"', "uno\\r\\ndos", "\t \n", None, "Ñandú  Grande "]
    once = _one(spark, values, clean_text)
    assert once == ["a b", 'dice "hola"', "uno dos", None, None, "Ñandú Grande"]
    assert _one(spark, once, clean_text) == once


def test_repair_encoding_single_pass(spark):
    # invented double-encoded text beside correct accents
    values = ["niÃ±o", "niño", "Ã‘andÃº", "Ã", "ÃƒÂ±", "ÂºC", "cafÃ© con Ã¡rbol"]
    assert _one(spark, values, repair_double_utf8) == ["niño", "niño", "Ñandú", "Ã", "Ã±", "ºC", "café con árbol"]


def test_repair_matches_a_python_decoder(spark):
    words = ["España", "corazón", "pingüino", "Ñu", "¿qué?", "año", "acción"]
    broken = [w.encode("utf-8").decode("cp1252", errors="replace") for w in words]
    assert _one(spark, broken, repair_double_utf8) == words


def test_size_bounds(spark):
    values = ["3-7", "3 - 7", "3/7", "7/3", "0,5", "tall", "", None, " 12 ", "1.5-2,5"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [(r.s.bajo, r.s.alto, r.s.tipo) for r in df.select("i", size_bounds("v").alias("s")).orderBy("i").collect()]
    assert got == [(3.0, 7.0, "range"), (3.0, 7.0, "range"), (3.0, 7.0, "range"), (3.0, 7.0, "reversed"),
                   (0.5, 0.5, "single"), (None, None, "text"), (None, None, "missing"), (None, None, "missing"),
                   (12.0, 12.0, "single"), (1.5, 2.5, "range")]


def test_standardize_values(spark):
    aliases = spark.createDataFrame([("spain", "España"), ("españa", "España"), ("uk", "Reino Unido")],
                                    "alias string, pais string")
    df = spark.createDataFrame([(1, " SPAIN "), (2, "España"), (3, "Narnia "), (4, None), (5, "uk")],
                               "id long, pais string")
    got = {r.id: (r.pais, r.mapeado) for r in standardize_values(df, "pais", aliases).collect()}
    assert got == {1: ("España", True), 2: ("España", True), 3: ("Narnia", False), 4: (None, False),
                   5: ("Reino Unido", True)}
