"""Basket pairs with a very wide order, approximate statistics, clusters against brute force."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

from conftest import data_root
from oracle import duck_rows
from pyspark.sql import functions as F

from tallo.operators.dedup import connected_components
from tallo.plans.analytics import (
    approx_distinct_customers_per_product_job,
    approx_order_value_quantiles_job,
    delivery_lead_time_quantiles_job,
    heavy_hitter_products,
    product_pairs,
)
from tallo.sources.tables import read_table

SMALL = os.path.join(data_root(), "sf0.001")


def _brute_pairs(orders, lines, k):
    baskets = defaultdict(set)
    live = {o for o, estado in orders if estado.strip().lower() != "rechazado"}
    for o, p in lines:
        if o in live:
            baskets[o].add(p)
    c = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            c[(a, b)] += 1
    ranked = sorted(c.items(), key=lambda x: (-x[1], x[0][0], x[0][1]))[:k]
    return [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(ranked)]


def test_pairs_exact_with_wide_orders(spark):
    # invented baskets: one very wide order and many small ones
    orders = [(o, "Entregado") for o in range(1, 40)] + [(40, "Rechazado")]
    lines = [(1, p) for p in range(1, 30)]
    lines += [(o, p) for o in range(2, 40) for p in (o % 5 + 1, o % 7 + 10, 3)]
    lines += [(40, 1), (40, 2)]
    pedido = spark.createDataFrame([(o, e) for o, e in orders], "id_pedido long, estado string")
    detalle = spark.createDataFrame([(i, o, p, 1, Decimal(1)) for i, (o, p) in enumerate(lines)],
                                    "id_detalle_pedido long, id_pedido long, id_producto long, cantidad int, "
                                    "precio_unidad decimal(15,2)")
    expected = _brute_pairs(orders, lines, 10)
    for leading in (2, 5, 1000):
        got = [tuple(r) for r in product_pairs(pedido, detalle, k=10, leading=leading).orderBy("rango").collect()]
        assert got == expected


def test_approx_distinct_within_five_percent(spark):
    got = {r.id_producto: r.clientes_aprox for r in approx_distinct_customers_per_product_job(spark, SMALL).collect()}
    _, exact = duck_rows(SMALL, "SELECT d.id_producto, count(DISTINCT p.id_cliente) FROM detalle_pedido d "
                                "JOIN pedido p ON d.id_pedido = p.id_pedido GROUP BY 1")
    exact = dict(exact)
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def _rank_ok(values, q, v):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_quantile_sketches_rank_within_bound(spark):
    _, vals = duck_rows(SMALL, "WITH l AS (SELECT DISTINCT id_detalle_pedido, id_pedido, cantidad, precio_unidad "
                               "FROM detalle_pedido) SELECT year(p.fecha_pedido), CAST(sum(cantidad * precio_unidad) "
                               "AS DOUBLE) FROM l JOIN pedido p ON l.id_pedido = p.id_pedido GROUP BY p.id_pedido, 1")
    by_year = defaultdict(list)
    for y, v in vals:
        by_year[y].append(v)
    rows = approx_order_value_quantiles_job(spark, SMALL).collect()
    assert len(rows) == 9 * len(by_year)
    assert all(_rank_ok(by_year[r.anio], r.cuantil, r.valor) for r in rows)
    _, lead = duck_rows(SMALL, "SELECT year(fecha_pedido), date_diff('day', fecha_pedido, fecha_entrega) FROM pedido "
                               "WHERE lower(trim(estado)) = 'entregado' AND fecha_entrega >= fecha_pedido")
    leads = defaultdict(list)
    for y, d in lead:
        leads[y].append(d)
    for r in delivery_lead_time_quantiles_job(spark, SMALL).collect():
        assert r.pedidos == len(leads[r.anio])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(leads[r.anio], q, v)


def test_heavy_hitters(spark):
    detalle = read_table(spark, SMALL, "detalle_pedido")
    got = {r.id_producto: r.lineas_aprox for r in heavy_hitter_products(detalle).collect()}
    _, rows = duck_rows(SMALL, "SELECT id_producto, count(*) FROM (SELECT DISTINCT * FROM detalle_pedido) GROUP BY 1")
    total = sum(n for _, n in rows)
    for p, n in rows:
        if n > 0.01 * total:
            assert abs(got[p] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert p not in got


def _repair(s):
    """Plain-Python single-pass repair of double-encoded UTF-8, the rule the Spark expression follows."""
    high = {}
    for b in range(0x80, 0xC0):
        try:
            high[bytes([b]).decode("cp1252")] = b
        except UnicodeDecodeError:
            high[chr(b)] = b
    out, i = [], 0
    while i < len(s):
        if s[i] == "Ã" and i + 1 < len(s) and s[i + 1] in high:
            out.append(chr(0x40 + high[s[i + 1]]))
            i += 2
        elif s[i] == "Â" and i + 1 < len(s) and 0xA0 <= ord(s[i + 1]) <= 0xBF:
            out.append(s[i + 1])
            i += 2
        else:
            out.append(s[i])
            i += 1
    return "".join(out)


def _union_find_clusters(rows):
    parent = {r["id_cliente"]: r["id_cliente"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def name(r):
        key = re.sub(r"[ \t\r\n]+", " ", _repair(r["nombre_cliente"] or "")).strip(" ").lower()
        return key or None

    by_key = defaultdict(list)
    for r in rows:
        n = name(r)
        if n is not None and r["ciudad"] is not None:
            by_key[("n", n, r["ciudad"])].append(r["id_cliente"])
        digits = re.sub("[^0-9]", "", r["telefono"] or "")
        if len(digits) >= 9:
            by_key[("p", digits)].append(r["id_cliente"])
    for ids in by_key.values():
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    groups = defaultdict(list)
    for k in parent:
        groups[find(k)].append(k)
    return {k: (min(m), len(m)) for m in groups.values() if len(m) > 1 for k in m}


def test_components_of_a_long_chain_take_few_rounds(spark, capsys):
    """Every item is linked with the next one only, under keys in no order; no round makes the estimated size longer."""
    links = spark.range(3000).select(F.explode(F.array("id", F.col("id") + 1)).alias("i"), F.col("id").alias("k"))
    found = connected_components(links.select(F.xxhash64("i").alias("i"), "k"), "i", "k", max_rounds=14)
    found.explain("cost")
    assert max(map(len, capsys.readouterr().out.splitlines())) < 1000
    assert [r.n for r in found.groupBy("label").agg(F.count("*").alias("n")).collect()] == [3001]
