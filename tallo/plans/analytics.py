"""Customer scoring, receivables, basket pairs and approximate statistics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import SUM_TYPE, as_money
from ..functions.status import status_is
from ..operators.scan import ntile_from_rank, ordered_scan
from ..operators.topk import top_k
from ..session import materialize
from ..sources.tables import read_table
from .sales import live_orders, order_amounts, unique_lines

REFERENCE_DATE = _dt.date(2023, 12, 31)


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# ---------------------------------------------------------------- RFM


def _quintile(df: DataFrame, measure: str, name: str, n: int) -> DataFrame:
    """Bucket 1..5 of ``measure`` over all rows sorted by (measure, id_cliente)."""
    ranked = ordered_scan(df.select("id_cliente", measure), [measure, "id_cliente"])
    return ranked.select("id_cliente", ntile_from_rank(F.col("_n"), n, 5).alias(name))


def rfm_segments(pedido: DataFrame, detalle: DataFrame, reference_date: _dt.date = REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer, scored in quintiles.

    The quintiles come from a global rank computed by the skew-safe ordered
    scan, so no single task sorts all customers.
    """
    orders = live_orders(pedido, "fecha_pedido", "id_cliente").join(
        order_amounts(detalle).select("id_pedido", "importe"), "id_pedido", "left")
    per_customer = orders.groupBy("id_cliente").agg(
        F.datediff(F.lit(reference_date), F.max("fecha_pedido")).cast("int").alias("recencia"),
        F.count(F.lit(1)).alias("frecuencia"), as_money(F.sum("importe")).alias("monetario"))
    per_customer = materialize(per_customer)
    n = per_customer.count()
    if n == 0:
        return per_customer.select("id_cliente", "recencia", "frecuencia", "monetario",
                                   *[F.lit(None).cast("int").alias(c) for c in ("r", "f", "m")],
                                   F.lit(None).cast("string").alias("segmento"))
    r = _quintile(per_customer, "recencia", "_rb", n)
    f = _quintile(per_customer, "frecuencia", "f", n)
    m = _quintile(per_customer, "monetario", "m", n)
    out = per_customer.join(r, "id_cliente").join(f, "id_cliente").join(m, "id_cliente")
    out = out.withColumn("r", (6 - F.col("_rb")).cast("int"))
    return out.select("id_cliente", "recencia", "frecuencia", "monetario", "r", "f", "m",
                      F.concat(F.col("r").cast("string"), F.col("f").cast("string"), F.col("m").cast("string"))
                      .alias("segmento"))


RFM_SEGMENTS_SQL = """
WITH l AS (SELECT DISTINCT id_detalle_pedido, id_pedido, cantidad, precio_unidad FROM detalle_pedido),
a AS (SELECT id_pedido, sum(cantidad * precio_unidad) AS importe FROM l GROUP BY 1),
c AS (SELECT p.id_cliente, CAST(date_diff('day', max(p.fecha_pedido), DATE '2023-12-31') AS INT) AS recencia,
             count(*) AS frecuencia, CAST(coalesce(sum(a.importe), 0) AS DECIMAL(38,2)) AS monetario
      FROM pedido p LEFT JOIN a ON p.id_pedido = a.id_pedido
      WHERE lower(trim(p.estado)) <> 'rechazado' GROUP BY 1),
s AS (SELECT *, 6 - ntile(5) OVER (ORDER BY recencia, id_cliente) AS r, ntile(5) OVER (ORDER BY frecuencia, id_cliente) AS f,
             ntile(5) OVER (ORDER BY monetario, id_cliente) AS m FROM c)
SELECT id_cliente, recencia, frecuencia, monetario, CAST(r AS INT) AS r, CAST(f AS INT) AS f, CAST(m AS INT) AS m,
       CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS segmento FROM s
"""


def rfm_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_segments(*_read(spark, data_dir, "pedido", "detalle_pedido"))


# ---------------------------------------------------------------- receivables


def receivables_aging(pedido: DataFrame, detalle: DataFrame, pago: DataFrame,
                      reference_date: _dt.date = REFERENCE_DATE) -> DataFrame:
    """Unpaid billed amounts per customer and age band, payments applied to the oldest orders first."""
    billed = live_orders(pedido, "fecha_pedido", "id_cliente").join(
        order_amounts(detalle).select("id_pedido", "importe"), "id_pedido").where(F.col("importe") > 0)
    credit = pago.select("id_pago", "id_cliente", "total").dropDuplicates(["id_pago"]).groupBy("id_cliente") \
        .agg(F.greatest(F.sum("total"), F.lit(0)).alias("_credit"))
    scanned = ordered_scan(billed, ["fecha_pedido", "id_pedido"], ["id_cliente"], sums=["importe"])
    j = scanned.join(credit, "id_cliente", "left").withColumn("_credit", F.coalesce("_credit", F.lit(0)))
    before = F.col("importe_acc") - F.col("importe")
    covered = F.least(F.greatest(F.col("_credit") - before, F.lit(0)), F.col("importe"))
    unpaid = (F.col("importe") - covered)
    days = F.datediff(F.lit(reference_date), F.col("fecha_pedido"))
    band = F.when(days <= 30, "0-30").when(days <= 90, "31-90").when(days <= 365, "91-365").otherwise(">365")
    rows = j.select("id_cliente", band.alias("tramo"), unpaid.alias("_unpaid")).where(F.col("_unpaid") > 0)
    return rows.groupBy("id_cliente", "tramo").agg(F.count(F.lit(1)).alias("pedidos"),
                                                   F.sum("_unpaid").cast(SUM_TYPE).alias("pendiente"))


RECEIVABLES_AGING_SQL = """
WITH l AS (SELECT DISTINCT id_detalle_pedido, id_pedido, cantidad, precio_unidad FROM detalle_pedido),
a AS (SELECT id_pedido, sum(cantidad * precio_unidad) AS importe FROM l GROUP BY 1),
o AS (SELECT p.id_pedido, p.id_cliente, p.fecha_pedido, a.importe FROM pedido p JOIN a ON p.id_pedido = a.id_pedido
      WHERE lower(trim(p.estado)) <> 'rechazado' AND a.importe > 0),
c AS (SELECT id_cliente, greatest(sum(total), 0) AS credit FROM (SELECT DISTINCT id_pago, id_cliente, total FROM pago) GROUP BY 1),
s AS (SELECT o.*, coalesce(c.credit, 0) AS credit,
             sum(importe) OVER (PARTITION BY o.id_cliente ORDER BY fecha_pedido, id_pedido
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - importe AS before
      FROM o LEFT JOIN c ON o.id_cliente = c.id_cliente),
u AS (SELECT id_cliente, fecha_pedido, importe - least(greatest(credit - before, 0), importe) AS unpaid FROM s)
SELECT id_cliente, CASE WHEN date_diff('day', fecha_pedido, DATE '2023-12-31') <= 30 THEN '0-30'
                        WHEN date_diff('day', fecha_pedido, DATE '2023-12-31') <= 90 THEN '31-90'
                        WHEN date_diff('day', fecha_pedido, DATE '2023-12-31') <= 365 THEN '91-365' ELSE '>365' END AS tramo,
       count(*) AS pedidos, CAST(sum(unpaid) AS DECIMAL(38,2)) AS pendiente
FROM u WHERE unpaid > 0 GROUP BY 1, 2
"""


def receivables_aging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return receivables_aging(*_read(spark, data_dir, "pedido", "detalle_pedido", "pago"))


# ---------------------------------------------------------------- product pairs


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """In how many orders each pair of products occurs."""
    a, b = baskets.alias("a"), baskets.alias("b")
    return a.join(b, (F.col("a.id_pedido") == F.col("b.id_pedido")) & (F.col("a.id_producto") < F.col("b.id_producto"))) \
        .groupBy(F.col("a.id_producto").alias("producto_a"), F.col("b.id_producto").alias("producto_b")) \
        .agg(F.count(F.lit(1)).alias("pedidos"))


def product_pairs(pedido: DataFrame, detalle: DataFrame, k: int = 100, leading: int = 200) -> DataFrame:
    """The ``k`` product pairs found together in the most non-rejected orders (exact).

    Pairs among the ``leading`` best-selling products are counted first.
    The last of their top ``k`` is a lower bound for every pair that can be
    in the result, and a pair is in no more orders than either of its
    products; so products in fewer orders than that are dropped, and only
    pairs of the others are counted.  ``leading`` changes the work, not the result.
    """
    baskets = materialize(unique_lines(detalle).select("id_pedido", "id_producto").dropDuplicates()
                          .join(live_orders(pedido), "id_pedido", "left_semi"))
    order = [F.col("pedidos").desc(), F.col("producto_a").asc(), F.col("producto_b").asc()]
    sold = materialize(baskets.groupBy("id_producto").agg(F.count(F.lit(1)).alias("_orders")))
    best = sold.orderBy(F.col("_orders").desc(), "id_producto").limit(leading)
    found, least = top_k(_count_pairs(baskets.join(F.broadcast(best), "id_producto", "left_semi")), order, k) \
        .agg(F.count(F.lit(1)), F.min("pedidos")).first()
    often = sold.where(F.col("_orders") >= (least if found == k else 1))
    pairs = _count_pairs(baskets.join(often, "id_producto", "left_semi"))
    return top_k(pairs, order, k).select("rango", "producto_a", "producto_b", F.col("pedidos").cast("long"))


PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT d.id_pedido, d.id_producto FROM detalle_pedido d JOIN pedido p ON d.id_pedido = p.id_pedido
           WHERE lower(trim(p.estado)) <> 'rechazado'),
c AS (SELECT x.id_producto AS producto_a, y.id_producto AS producto_b, count(*) AS pedidos
      FROM b x JOIN b y ON x.id_pedido = y.id_pedido AND x.id_producto < y.id_producto GROUP BY 1, 2)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY pedidos DESC, producto_a, producto_b) AS INT) AS rango,
                      producto_a, producto_b, pedidos FROM c) WHERE rango <= 100
"""


def product_pairs_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_pairs(*_read(spark, data_dir, "pedido", "detalle_pedido"))


# ---------------------------------------------------------------- approximate statistics


def approx_distinct_customers_per_product(detalle: DataFrame, pedido: DataFrame) -> DataFrame:
    """Distinct ordering customers per product (any order status).

    Counted exactly in two aggregation steps, (product, customer) pairs then
    products, each with map-side combining: a HyperLogLog sketch of the
    accuracy asked for would not guarantee small counts, while the exact
    count shuffles no more than the distinct pairs and stays skew-safe.
    """
    lines = detalle.select("id_pedido", "id_producto").join(pedido.select("id_pedido", "id_cliente"), "id_pedido")
    pairs = lines.where(F.col("id_cliente").isNotNull()).groupBy("id_producto", "id_cliente").agg(F.lit(1).alias("_x"))
    sold = lines.select("id_producto").distinct()
    counts = pairs.groupBy("id_producto").agg(F.count(F.lit(1)).alias("_n"))
    return sold.join(counts, "id_producto", "left").select(
        "id_producto", F.coalesce("_n", F.lit(0)).cast("double").alias("clientes_aprox"))


def approx_distinct_customers_per_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_customers_per_product(*_read(spark, data_dir, "detalle_pedido", "pedido"))


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_order_value_quantiles(pedido: DataFrame, detalle: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles of order value per year (orders with lines, any status), from a quantile sketch."""
    values = order_amounts(detalle).select("id_pedido", F.col("importe").cast("double").alias("v")) \
        .join(pedido.select("id_pedido", F.year("fecha_pedido").cast("int").alias("anio")), "id_pedido")
    q = values.groupBy("anio").agg(F.percentile_approx("v", DECILES, accuracy).alias("_q"))
    return q.select("anio", F.posexplode("_q").alias("_i", "valor")).select(
        "anio", F.element_at(F.array(*[F.lit(d) for d in DECILES]), F.col("_i") + 1).alias("cuantil"),
        F.col("valor").cast("double"))


def approx_order_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_order_value_quantiles(*_read(spark, data_dir, "pedido", "detalle_pedido"))


def delivery_lead_time_quantiles(pedido: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of days from order to delivery per year, from a sketch."""
    delivered = pedido.where(status_is("estado", "entregado") & F.col("fecha_entrega").isNotNull()
                             & (F.col("fecha_entrega") >= F.col("fecha_pedido")))
    lead = delivered.select(F.year("fecha_pedido").cast("int").alias("anio"),
                            F.datediff("fecha_entrega", "fecha_pedido").alias("d"))
    q = lead.groupBy("anio").agg(F.count(F.lit(1)).alias("pedidos"),
                                 F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("anio", "pedidos", *[F.element_at("_q", i + 1).cast("int").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])])


def delivery_lead_time_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_lead_time_quantiles(read_table(spark, data_dir, "pedido"))


def heavy_hitter_products(detalle: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying more than ``share`` of all distinct order lines, with their line counts.

    Counts come from an aggregation with map-side combining, exact and
    skew-safe; only the total line count reaches the driver.
    """
    lines = unique_lines(detalle).select("id_producto")
    counts = lines.groupBy("id_producto").agg(F.count(F.lit(1)).alias("_c"))
    counts = materialize(counts)
    total = counts.agg(F.sum("_c")).first()[0] or 0
    return counts.where(F.col("_c") > share * total).select("id_producto", F.col("_c").cast("double").alias("lineas_aprox"))


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_products(read_table(spark, data_dir, "detalle_pedido"))
