"""Edge cases of the column rules, identity numbering and the dump reader on small invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallo import retail
from tallo.operators.constraints import check_length, check_primary_key, split
from tallo.operators.hierarchy import accept_chains, flatten_hierarchy
from tallo.operators.scan import assign_identity, ordered_scan
from tallo.session import materialize


def test_length_counts_characters_and_cuts_trailing_spaces(spark):
    df = spark.createDataFrame([(1, "ñññ"), (2, "abcd"), (3, "abc  "), (4, None), (5, " ab")], "id long, s string")
    out = {r.id: (r.s, r._errors) for r in check_length(df, {"s": 3}).collect()}
    assert out[1] == ("ñññ", [])
    assert out[2] == ("abcd", ["length:s"])
    assert out[3] == ("abc", [])
    assert out[4] == (None, [])
    assert out[5] == (" ab", [])


@pytest.mark.parametrize("copies", [5, 3000])
def test_primary_key_keeps_exactly_one_of_identical_copies(spark, copies):
    rows = [(7, "x")] * copies + [(8, "y"), (9, "z"), (9, "a")]
    df = spark.createDataFrame(rows, "id long, v string")
    checked = split(check_primary_key(df, "id"))
    assert checked.valid.count() == 3
    rejected = checked.rejected.collect()
    assert len(rejected) == copies
    assert {r.id for r in rejected} == {7, 9}
    assert all(r.reasons == "pk:id" for r in rejected)
    # the first by the other columns wins a repeated key
    assert [r.v for r in checked.valid.where("id = 9").collect()] == ["a"]


def test_identity_is_dense_and_independent_of_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    expected = sorted(r.v for r in base.collect())
    for parts in (1, 3, 11):
        numbered = assign_identity(base.repartition(parts), "n", ["v"])
        got = sorted((r.n, r.v) for r in numbered.collect())
        assert [n for n, _ in got] == list(range(1, 5001))
        assert [v for _, v in got] == expected


def test_identity_of_empty_input(spark):
    empty = spark.createDataFrame([], "v long")
    assert assign_identity(empty, "n", ["v"]).count() == 0


def test_ordered_scan_splits_a_hot_group(spark):
    # one group holds most rows; the running sums must still be exact
    rows = [(1, i, 1) for i in range(3000)] + [(2, i, 2) for i in range(10)]
    df = spark.createDataFrame(rows, "g long, t long, x long")
    out = ordered_scan(df, ["t"], ["g"], sums=["x"], previous=["t"], num_partitions=6)
    for r in out.collect():
        assert r._n == r.t + 1
        assert r.x_acc == r.x * (r.t + 1)
        assert r.t_prev == (None if r.t == 0 else r.t - 1)


def test_boss_chains(spark):
    # two roots, own boss, later boss, a missing boss, a two-person cycle and a long chain
    rows = [(1, None), (2, 1), (3, 2), (4, 4), (5, 9), (6, 99), (7, 6), (10, 11), (11, 10), (12, None)]
    rows += [(100 + i, 100 + i - 1 if i else 12) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, boss long").withColumn("ok", F.lit(True))
    got = {r.id: (r._accepted, r._parent_status) for r in accept_chains(df, "id", "boss", "ok").collect()}
    assert got[1] == (True, "ok") and got[3] == (True, "ok") and got[4] == (True, "ok")
    assert got[5] == (False, "missing") and got[6] == (False, "missing") and got[7] == (False, "cascade")
    assert got[10] == (False, "later") and got[11] == (False, "cascade")
    assert all(got[100 + i] == (True, "ok") for i in range(40))


def test_rejected_boss_cascades_through_acceptance(spark):
    df = spark.createDataFrame([(1, None, True), (2, 1, False), (3, 2, True), (4, 3, True)],
                               "id long, boss long, ok boolean")
    got = {r.id: r._accepted for r in accept_chains(df, "id", "boss", "ok").collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_flatten_hierarchy_paths_and_unreached(spark):
    rows = [(1, None), (2, 1), (3, 2), (5, 3), (4, 4), (6, 7), (7, 6), (8, 42), (9, 8), (20, 5)]
    df = spark.createDataFrame(rows, "id long, boss long")
    got = {r.id: (r.alcanzable, r.id_raiz, r.nivel, r.ruta) for r in flatten_hierarchy(df, "id", "boss").collect()}
    assert got[1] == (True, 1, 1, "1")
    assert got[20] == (True, 1, 5, "1/2/3/5/20")
    for unreached in (4, 6, 7, 8, 9):
        assert got[unreached] == (False, None, None, None)


def test_no_path_is_built_for_people_below_a_cycle(spark, monkeypatch):
    from tallo.operators import hierarchy

    longest = []

    def watched(df):
        if "_path" in df.columns:
            longest.append(df.agg(F.count("_path"), F.max(F.length("_path"))).first())
        return materialize(df)

    monkeypatch.setattr(hierarchy, "materialize", watched)
    # invented: 1 leads 2; 10 and 11 are each other's boss, and 2,000 people hang below them in one chain
    df = spark.createDataFrame([(1, None), (2, 1), (10, 11), (11, 10)] + [(i, i - 1) for i in range(12, 2012)],
                               "id long, boss long")
    flat = flatten_hierarchy(df, "id", "boss")
    assert sorted(r.ruta for r in flat.where("alcanzable").collect()) == ["1", "1/2"]
    assert flat.where("not alcanzable and ruta is null and nivel is null").count() == 2002
    assert longest and max(n for n, _ in longest) == 2 and max(n for _, n in longest) == 3


def _lines(spark, texts):
    return spark.createDataFrame([("f.sql", i + 1, t) for i, t in enumerate(texts)], "archivo string, linea long, texto string")


def test_spec_types_match_the_tables(spark):
    for spec in retail.TABLES:
        assert spec.key == spec.columns[0].name
    assert retail.PEDIDO.column("fecha_pedido").dtype.simpleString() == "date"
    assert retail.PAGO.column("total").dtype.simpleString() == "decimal(15,2)"
