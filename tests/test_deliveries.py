"""Deliveries appended to a loaded database.  All rows are made up for the test."""

from __future__ import annotations

from tallo import retail
from tallo.plans.deliveries import append_delivery, stored_keys
from tallo.plans.load import load_tables

SPECS = (retail.OFICINA, retail.EMPLEADO)


def people(spark, rows):
    """(id, office, boss) as employees."""
    return spark.createDataFrame([(i, "n", "a", None, "1", "e", office, boss, None) for i, office, boss in rows],
                                 retail.EMPLEADO.schema())


def test_new_employees_are_checked_against_stored_and_new_bosses(spark):
    office = spark.createDataFrame([(1, "A", "c", "p", None, "1", "2", "3", None)], retail.OFICINA.schema())
    first = [(1, 1, None), (2, 1, 1), (3, 9, 1)]
    batch = [(8, 1, 7), (7, 1, 6), (6, 1, 2), (5, 1, 3), (9, 1, 5), (10, 1, 11), (11, 1, 11), (2, 9, 1), (12, 1, 4), (13, 1, 2), (13, 1, 2)]
    load_tables(spark, {"oficina": office, "empleado": people(spark, first)}, "staff_db", specs=SPECS)
    files = set(spark.table("staff_db.empleado").inputFiles())
    found = append_delivery(spark, {"empleado": people(spark, batch)}, "staff_db", SPECS).collect()
    assert sorted(((r.id, r.reasons) for r in found), key=str) == sorted([
        (8, None), (7, None), (6, None), (5, "fk:id_jefe"), (9, "fk:id_jefe"), (10, "fk:id_jefe"), (11, None),
        (2, "fk:id_oficina,pk:id_empleado"), (12, "fk:id_jefe"), (13, None), (13, "pk:id_empleado")], key=str)
    spark.catalog.refreshTable("staff_db.empleado")
    assert files <= set(spark.table("staff_db.empleado").inputFiles())
    load_tables(spark, {"oficina": office, "empleado": people(spark, first + batch)}, "all_staff_db", specs=SPECS)
    stored = sorted(map(tuple, spark.table("staff_db.empleado").collect()))
    assert stored == sorted(map(tuple, spark.table("all_staff_db.empleado").collect()))
    again = append_delivery(spark, {"empleado": people(spark, batch)}, "staff_db", SPECS)
    assert again.where("reasons is null").isEmpty()
    assert sorted(map(tuple, spark.table("staff_db.empleado").collect())) == stored


def test_only_the_touched_range_of_keys_is_read(spark):
    spark.range(1000).write.mode("overwrite").saveAsTable("default.numbers")
    keys = stored_keys(spark, "default", "numbers", "id", [spark.range(40, 50), spark.range(45, 60), spark.range(0)])
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,59)" in plan
    assert keys.count() == 20
    assert stored_keys(spark, "default", "numbers", "id", [spark.range(0)]).isEmpty()
