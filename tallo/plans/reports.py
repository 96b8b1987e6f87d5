"""Sales, customer and payment reports over the order-entry tables.

Each report is a DataFrame function of the tables it reads plus a ``*_job``
that reads those tables from a folder of Parquet files.  Line amounts are
``cantidad × precio_unidad`` (the price charged on the line); re-delivered
copies of a line or payment count once.  Lines are aggregated per order
before they meet customer or product tables, so the large table is shuffled
at most once, on the skew-free order key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import SUM_TYPE, as_money
from ..functions.status import canonical, status_is
from ..functions.text import name_key
from ..operators.scan import ordered_scan
from ..operators.standardize import standardize_values
from ..operators.topk import top_k, top_k_per_group
from ..retail import ORDER_STATUSES, PAYMENT_METHODS
from ..sources.tables import read_table
from .sales import billed_lines, live_orders, order_amounts, unique_lines

REFERENCE_DATE = _dt.date(2023, 12, 31)


def _year(c: str) -> F.Column:
    return F.year(c).cast("int")


def _month(c: str) -> F.Column:
    return F.month(c).cast("int")


# ---------------------------------------------------------------- revenue


def revenue_by_category_month(detalle: DataFrame, pedido: DataFrame, producto: DataFrame,
                              lines_clustered: bool = False) -> DataFrame:
    """Orders, units and revenue per product category and month of ordering (any status).

    ``lines_clustered`` marks order lines that already come clustered by
    order, such as the bucketed tables of a loaded database.
    """
    orders = pedido.select("id_pedido", _year("fecha_pedido").alias("order_year"),
                           _month("fecha_pedido").alias("order_month"))
    products = producto.select("id_producto", F.col("categoria").alias("category"))
    lines = unique_lines(detalle, lines_clustered).join(orders, "id_pedido").join(products, "id_producto")
    per_order = lines.groupBy("category", "order_year", "order_month", "id_pedido").agg(
        F.sum("cantidad").alias("units"), F.sum("importe").alias("revenue"))
    return per_order.groupBy("category", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast(SUM_TYPE).alias("revenue"),
    )


REVENUE_BY_CATEGORY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT id_detalle_pedido, id_pedido, id_producto, cantidad, precio_unidad FROM detalle_pedido)
SELECT p.categoria AS category, CAST(year(o.fecha_pedido) AS INT) AS order_year,
       CAST(month(o.fecha_pedido) AS INT) AS order_month, count(DISTINCT l.id_pedido) AS n_orders,
       CAST(sum(l.cantidad) AS BIGINT) AS units, CAST(sum(l.cantidad * l.precio_unidad) AS DECIMAL(38,2)) AS revenue
FROM l JOIN pedido o ON l.id_pedido = o.id_pedido JOIN producto p ON l.id_producto = p.id_producto
GROUP BY 1, 2, 3
"""


def revenue_by_category_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_category_month(read_table(spark, data_dir, "detalle_pedido"), read_table(spark, data_dir, "pedido"), read_table(spark, data_dir, "producto"))


def revenue_by_category_month_from_database(spark: SparkSession, database: str = "vivero") -> DataFrame:
    """The flagship report over a loaded database, whose order lines are bucketed by order."""
    t = {n: spark.table(f"`{database}`.`{n}`") for n in ("detalle_pedido", "pedido", "producto")}
    return revenue_by_category_month(t["detalle_pedido"], t["pedido"], t["producto"], lines_clustered=True)


def order_totals(pedido: DataFrame, detalle: DataFrame) -> DataFrame:
    """Lines, units and amount of every order header; zeros for orders without lines."""
    amounts = order_amounts(detalle)
    return pedido.select("id_pedido").join(amounts, "id_pedido", "left").select(
        "id_pedido",
        F.coalesce("lineas", F.lit(0)).cast("long").alias("lineas"),
        F.coalesce("unidades", F.lit(0)).cast("long").alias("unidades"),
        as_money("importe").alias("importe"),
    )


ORDER_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT id_detalle_pedido, id_pedido, cantidad, precio_unidad FROM detalle_pedido),
a AS (SELECT id_pedido, count(*) AS lineas, sum(cantidad) AS unidades, sum(cantidad * precio_unidad) AS importe
      FROM l GROUP BY id_pedido)
SELECT p.id_pedido, CAST(coalesce(a.lineas, 0) AS BIGINT) AS lineas, CAST(coalesce(a.unidades, 0) AS BIGINT) AS unidades,
       CAST(coalesce(a.importe, 0) AS DECIMAL(38,2)) AS importe
FROM pedido p LEFT JOIN a ON p.id_pedido = a.id_pedido
"""


def order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals(read_table(spark, data_dir, "pedido"), read_table(spark, data_dir, "detalle_pedido"))


def _monthly(detalle: DataFrame, pedido: DataFrame) -> DataFrame:
    lines = billed_lines(detalle, pedido, "fecha_pedido")
    per_order = lines.groupBy(_year("fecha_pedido").alias("anio"), _month("fecha_pedido").alias("mes"),
                              "id_pedido").agg(F.sum("importe").alias("importe"))
    return per_order.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("importe").cast(SUM_TYPE).alias("importe"))


def monthly_revenue_running_total(pedido: DataFrame, detalle: DataFrame) -> DataFrame:
    """Monthly revenue of non-rejected orders with a running total restarting each year."""
    monthly = _monthly(detalle, pedido)
    w = Window.partitionBy("anio").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("acumulado", F.sum("importe").over(w).cast(SUM_TYPE))


_BILLED_LINES_SQL = """
WITH l AS (SELECT DISTINCT id_detalle_pedido, id_pedido, id_producto, cantidad, precio_unidad FROM detalle_pedido),
o AS (SELECT * FROM pedido WHERE lower(trim(estado)) <> 'rechazado'),
b AS (SELECT l.*, l.cantidad * l.precio_unidad AS importe, o.fecha_pedido, o.id_cliente
      FROM l JOIN o ON l.id_pedido = o.id_pedido)
"""

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = _BILLED_LINES_SQL + """,
m AS (SELECT CAST(year(fecha_pedido) AS INT) AS anio, CAST(month(fecha_pedido) AS INT) AS mes,
             count(DISTINCT id_pedido) AS pedidos, CAST(sum(importe) AS DECIMAL(38,2)) AS importe FROM b GROUP BY 1, 2)
SELECT anio, mes, pedidos, importe,
       CAST(sum(importe) OVER (PARTITION BY anio ORDER BY mes) AS DECIMAL(38,2)) AS acumulado FROM m
"""


def monthly_revenue_running_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_running_total(read_table(spark, data_dir, "pedido"),
                                         read_table(spark, data_dir, "detalle_pedido"))


def category_revenue_year_over_year(pedido: DataFrame, detalle: DataFrame, producto: DataFrame) -> DataFrame:
    """Yearly revenue per category next to the category's revenue of the year before."""
    lines = billed_lines(detalle, pedido, "fecha_pedido").join(
        producto.select("id_producto", "categoria"), "id_producto")
    yearly = lines.groupBy("categoria", _year("fecha_pedido").alias("anio")).agg(
        F.sum("importe").cast(SUM_TYPE).alias("importe"))
    prev = yearly.select("categoria", (F.col("anio") + 1).alias("anio"), F.col("importe").alias("importe_anterior"))
    out = yearly.join(prev, ["categoria", "anio"], "left")
    growth = F.when(F.col("importe_anterior").isNull() | (F.col("importe_anterior") == 0), None).otherwise(
        F.col("importe").cast("double") / F.col("importe_anterior").cast("double") - 1)
    return out.select("categoria", "anio", "importe", "importe_anterior", growth.alias("crecimiento"))


CATEGORY_REVENUE_YEAR_OVER_YEAR_SQL = _BILLED_LINES_SQL + """,
y AS (SELECT p.categoria, CAST(year(b.fecha_pedido) AS INT) AS anio, CAST(sum(b.importe) AS DECIMAL(38,2)) AS importe
      FROM b JOIN producto p ON b.id_producto = p.id_producto GROUP BY 1, 2)
SELECT y.categoria, y.anio, y.importe, q.importe AS importe_anterior,
       CASE WHEN q.importe IS NULL OR q.importe = 0 THEN NULL
            ELSE CAST(y.importe AS DOUBLE) / CAST(q.importe AS DOUBLE) - 1 END AS crecimiento
FROM y LEFT JOIN y q ON q.categoria = y.categoria AND q.anio = y.anio - 1
"""


def category_revenue_year_over_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_revenue_year_over_year(read_table(spark, data_dir, "pedido"), read_table(spark, data_dir, "detalle_pedido"), read_table(spark, data_dir, "producto"))


def order_status_summary(pedido: DataFrame, detalle: DataFrame) -> DataFrame:
    """Orders, orders without lines and amounts per year and normalized status."""
    orders = pedido.select("id_pedido", _year("fecha_pedido").alias("anio"),
                           canonical("estado", ORDER_STATUSES).alias("estado"))
    joined = orders.join(order_amounts(detalle), "id_pedido", "left")
    return joined.groupBy("anio", "estado").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.sum(F.when(F.col("lineas").isNull(), 1).otherwise(0)).cast("long").alias("sin_lineas"),
        as_money(F.sum("importe")).alias("importe"),
    )


_STATUS_SQL = """CASE WHEN lower(trim(estado)) = 'entregado' THEN 'Entregado'
     WHEN lower(trim(estado)) = 'pendiente' THEN 'Pendiente'
     WHEN lower(trim(estado)) = 'rechazado' THEN 'Rechazado' ELSE trim(estado) END"""

ORDER_STATUS_SUMMARY_SQL = f"""
WITH l AS (SELECT DISTINCT id_detalle_pedido, id_pedido, cantidad, precio_unidad FROM detalle_pedido),
a AS (SELECT id_pedido, sum(cantidad * precio_unidad) AS importe FROM l GROUP BY 1)
SELECT CAST(year(p.fecha_pedido) AS INT) AS anio, {_STATUS_SQL} AS estado, count(*) AS pedidos,
       CAST(sum(CASE WHEN a.id_pedido IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sin_lineas,
       CAST(coalesce(sum(a.importe), 0) AS DECIMAL(38,2)) AS importe
FROM pedido p LEFT JOIN a ON p.id_pedido = a.id_pedido GROUP BY 1, 2
"""


def order_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_summary(read_table(spark, data_dir, "pedido"), read_table(spark, data_dir, "detalle_pedido"))


def _billed_orders(detalle: DataFrame, pedido: DataFrame, *columns: str) -> DataFrame:
    """Non-rejected orders that have lines, with units and amount per order."""
    return order_amounts(detalle).join(live_orders(pedido, *columns), "id_pedido")


def sales_summary_by_office_year(detalle: DataFrame, pedido: DataFrame, cliente: DataFrame,
                                 empleado: DataFrame) -> DataFrame:
    """Orders, units and revenue per office of the customer's sales representative and year."""
    orders = _billed_orders(detalle, pedido, "fecha_pedido", "id_cliente")
    reps = cliente.select("id_cliente", "id_empleado_rep_ventas")
    offices = empleado.select(F.col("id_empleado").alias("id_empleado_rep_ventas"), "id_oficina")
    j = orders.join(reps, "id_cliente").join(offices, "id_empleado_rep_ventas", "left")
    return j.groupBy("id_oficina", _year("fecha_pedido").alias("anio")).agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.sum("unidades").cast("long").alias("unidades"),
        F.sum("importe").cast(SUM_TYPE).alias("importe"),
    )


SALES_SUMMARY_BY_OFFICE_YEAR_SQL = _BILLED_LINES_SQL + """
SELECT e.id_oficina, CAST(year(b.fecha_pedido) AS INT) AS anio, count(DISTINCT b.id_pedido) AS pedidos,
       CAST(sum(b.cantidad) AS BIGINT) AS unidades, CAST(sum(b.importe) AS DECIMAL(38,2)) AS importe
FROM b JOIN cliente c ON b.id_cliente = c.id_cliente
LEFT JOIN empleado e ON e.id_empleado = c.id_empleado_rep_ventas
GROUP BY 1, 2
"""


def sales_summary_by_office_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_summary_by_office_year(read_table(spark, data_dir, "detalle_pedido"), read_table(spark, data_dir, "pedido"), read_table(spark, data_dir, "cliente"), read_table(spark, data_dir, "empleado"))


def sales_rep_performance(empleado: DataFrame, cliente: DataFrame, pedido: DataFrame,
                          detalle: DataFrame) -> DataFrame:
    """Customers served, orders taken and amount sold per sales representative and year."""
    orders = live_orders(pedido, "fecha_pedido", "id_cliente").join(
        cliente.where(F.col("id_empleado_rep_ventas").isNotNull())
        .select("id_cliente", F.col("id_empleado_rep_ventas").alias("id_empleado")), "id_cliente")
    orders = orders.join(order_amounts(detalle).select("id_pedido", "importe"), "id_pedido", "left")
    per_customer = orders.groupBy("id_empleado", _year("fecha_pedido").alias("anio"), "id_cliente").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("importe").alias("importe"))
    return per_customer.groupBy("id_empleado", "anio").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("pedidos").cast("long").alias("pedidos"),
        as_money(F.sum("importe")).alias("importe"),
    )


SALES_REP_PERFORMANCE_SQL = """
WITH l AS (SELECT DISTINCT id_detalle_pedido, id_pedido, cantidad, precio_unidad FROM detalle_pedido),
a AS (SELECT id_pedido, sum(cantidad * precio_unidad) AS importe FROM l GROUP BY 1),
o AS (SELECT p.id_pedido, p.fecha_pedido, p.id_cliente, c.id_empleado_rep_ventas AS id_empleado
      FROM pedido p JOIN cliente c ON p.id_cliente = c.id_cliente
      WHERE lower(trim(p.estado)) <> 'rechazado' AND c.id_empleado_rep_ventas IS NOT NULL)
SELECT o.id_empleado, CAST(year(o.fecha_pedido) AS INT) AS anio, count(DISTINCT o.id_cliente) AS clientes,
       count(DISTINCT o.id_pedido) AS pedidos, CAST(coalesce(sum(a.importe), 0) AS DECIMAL(38,2)) AS importe
FROM o LEFT JOIN a ON o.id_pedido = a.id_pedido GROUP BY 1, 2
"""


def sales_rep_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rep_performance(read_table(spark, data_dir, "empleado"), read_table(spark, data_dir, "cliente"), read_table(spark, data_dir, "pedido"), read_table(spark, data_dir, "detalle_pedido"))


# ---------------------------------------------------------------- customers


def _paid_per_customer(pago: DataFrame) -> DataFrame:
    return (pago.select("id_pago", "id_cliente", "total").dropDuplicates(["id_pago"])
            .groupBy("id_cliente").agg(F.sum("total").alias("pagado")))


def _billed_per_customer(pedido: DataFrame, detalle: DataFrame) -> DataFrame:
    return _billed_orders(detalle, pedido, "id_cliente").groupBy("id_cliente").agg(
        F.sum("importe").alias("facturado"))


def customer_summary(cliente: DataFrame, pedido: DataFrame, detalle: DataFrame, pago: DataFrame) -> DataFrame:
    """Order count, first and last order, amount billed and paid for every customer."""
    orders = live_orders(pedido, "fecha_pedido", "id_cliente").join(
        order_amounts(detalle).select("id_pedido", "importe"), "id_pedido", "left")
    per_customer = orders.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("pedidos"), F.min("fecha_pedido").alias("primera"),
        F.max("fecha_pedido").alias("ultima"), F.sum("importe").alias("facturado"))
    customers = cliente.select("id_cliente").distinct()
    out = customers.join(per_customer, "id_cliente", "left").join(_paid_per_customer(pago), "id_cliente", "left")
    return out.select(
        "id_cliente", F.coalesce("pedidos", F.lit(0)).cast("long").alias("pedidos"), "primera", "ultima",
        as_money("facturado").alias("facturado"), as_money("pagado").alias("pagado"))


CUSTOMER_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT id_detalle_pedido, id_pedido, cantidad, precio_unidad FROM detalle_pedido),
a AS (SELECT id_pedido, sum(cantidad * precio_unidad) AS importe FROM l GROUP BY 1),
o AS (SELECT p.id_cliente, count(*) AS pedidos, min(p.fecha_pedido) AS primera, max(p.fecha_pedido) AS ultima,
             sum(a.importe) AS facturado
      FROM pedido p LEFT JOIN a ON p.id_pedido = a.id_pedido
      WHERE lower(trim(p.estado)) <> 'rechazado' GROUP BY 1),
g AS (SELECT id_cliente, sum(total) AS pagado FROM (SELECT DISTINCT * FROM pago) GROUP BY 1)
SELECT c.id_cliente, CAST(coalesce(o.pedidos, 0) AS BIGINT) AS pedidos, o.primera, o.ultima,
       CAST(coalesce(o.facturado, 0) AS DECIMAL(38,2)) AS facturado, CAST(coalesce(g.pagado, 0) AS DECIMAL(38,2)) AS pagado
FROM (SELECT DISTINCT id_cliente FROM cliente) c LEFT JOIN o ON c.id_cliente = o.id_cliente
LEFT JOIN g ON c.id_cliente = g.id_cliente
"""


def customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_summary(read_table(spark, data_dir, "cliente"), read_table(spark, data_dir, "pedido"), read_table(spark, data_dir, "detalle_pedido"), read_table(spark, data_dir, "pago"))


def customer_order_sequence(pedido: DataFrame, detalle: DataFrame) -> DataFrame:
    """Each customer's orders numbered in time with a running billed total and the gap in days."""
    orders = live_orders(pedido, "fecha_pedido", "id_cliente").join(
        order_amounts(detalle).select("id_pedido", "importe"), "id_pedido", "left")
    orders = orders.withColumn("importe", as_money("importe"))
    scanned = ordered_scan(orders, ["fecha_pedido", "id_pedido"], ["id_cliente"], sums=["importe"],
                           previous=["fecha_pedido"])
    return scanned.select(
        "id_pedido", "id_cliente", F.col("_n").alias("n"), "importe",
        F.col("importe_acc").cast(SUM_TYPE).alias("acumulado"),
        F.datediff("fecha_pedido", "fecha_pedido_prev").cast("int").alias("dias_desde_anterior"))


CUSTOMER_ORDER_SEQUENCE_SQL = """
WITH l AS (SELECT DISTINCT id_detalle_pedido, id_pedido, cantidad, precio_unidad FROM detalle_pedido),
a AS (SELECT id_pedido, sum(cantidad * precio_unidad) AS importe FROM l GROUP BY 1),
o AS (SELECT p.id_pedido, p.id_cliente, p.fecha_pedido, CAST(coalesce(a.importe, 0) AS DECIMAL(38,2)) AS importe
      FROM pedido p LEFT JOIN a ON p.id_pedido = a.id_pedido WHERE lower(trim(p.estado)) <> 'rechazado')
SELECT id_pedido, id_cliente, row_number() OVER w AS n, importe,
       CAST(sum(importe) OVER (PARTITION BY id_cliente ORDER BY fecha_pedido, id_pedido
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS acumulado,
       CAST(date_diff('day', lag(fecha_pedido) OVER w, fecha_pedido) AS INT) AS dias_desde_anterior
FROM o WINDOW w AS (PARTITION BY id_cliente ORDER BY fecha_pedido, id_pedido)
"""


def customer_order_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_sequence(read_table(spark, data_dir, "pedido"), read_table(spark, data_dir, "detalle_pedido"))


def inactive_customers(cliente: DataFrame, pedido: DataFrame, detalle: DataFrame,
                       reference_date: _dt.date = REFERENCE_DATE) -> DataFrame:
    """Customers with orders whose latest non-rejected order is before the last year of the data."""
    cutoff = _dt.date(reference_date.year, 1, 1)
    orders = live_orders(pedido, "fecha_pedido", "id_cliente").join(
        order_amounts(detalle).select("id_pedido", "importe"), "id_pedido", "left")
    per_customer = orders.groupBy("id_cliente").agg(
        F.max("fecha_pedido").alias("ultima"), F.count(F.lit(1)).alias("pedidos"),
        as_money(F.sum("importe")).alias("facturado"))
    known = cliente.select("id_cliente").distinct()
    return per_customer.where(F.col("ultima") < F.lit(cutoff)).join(known, "id_cliente", "left_semi").select(
        "id_cliente", "ultima", F.datediff(F.lit(reference_date), "ultima").cast("int").alias("dias"),
        "pedidos", "facturado")


INACTIVE_CUSTOMERS_SQL = """
WITH l AS (SELECT DISTINCT id_detalle_pedido, id_pedido, cantidad, precio_unidad FROM detalle_pedido),
a AS (SELECT id_pedido, sum(cantidad * precio_unidad) AS importe FROM l GROUP BY 1),
o AS (SELECT p.id_cliente, max(p.fecha_pedido) AS ultima, count(*) AS pedidos,
             CAST(coalesce(sum(a.importe), 0) AS DECIMAL(38,2)) AS facturado
      FROM pedido p LEFT JOIN a ON p.id_pedido = a.id_pedido
      WHERE lower(trim(p.estado)) <> 'rechazado' GROUP BY 1)
SELECT id_cliente, ultima, CAST(date_diff('day', ultima, DATE '2023-12-31') AS INT) AS dias, pedidos, facturado
FROM o WHERE ultima < DATE '2023-01-01' AND id_cliente IN (SELECT id_cliente FROM cliente)
"""


def inactive_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inactive_customers(read_table(spark, data_dir, "cliente"), read_table(spark, data_dir, "pedido"), read_table(spark, data_dir, "detalle_pedido"))


def top_products_by_revenue(detalle: DataFrame, pedido: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest revenue from non-rejected orders."""
    lines = billed_lines(detalle, pedido)
    per_order = lines.groupBy("id_producto", "id_pedido").agg(
        F.sum("importe").alias("importe"), F.sum("cantidad").alias("unidades"))
    per_product = per_order.groupBy("id_producto").agg(
        F.sum("importe").cast(SUM_TYPE).alias("importe"), F.sum("unidades").cast("long").alias("unidades"),
        F.count(F.lit(1)).alias("pedidos"))
    ranked = top_k(per_product, [F.col("importe").desc(), F.col("id_producto").asc()], k)
    return ranked.select("rango", "id_producto", "importe", "unidades", "pedidos")


TOP_PRODUCTS_BY_REVENUE_SQL = _BILLED_LINES_SQL + """,
p AS (SELECT id_producto, CAST(sum(importe) AS DECIMAL(38,2)) AS importe, CAST(sum(cantidad) AS BIGINT) AS unidades,
             count(DISTINCT id_pedido) AS pedidos FROM b GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY importe DESC, id_producto) AS INT) AS rango,
                      id_producto, importe, unidades, pedidos FROM p) WHERE rango <= 20
"""


def top_products_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_revenue(read_table(spark, data_dir, "detalle_pedido"), read_table(spark, data_dir, "pedido"))


def top_customers_per_country(cliente: DataFrame, alias_pais: DataFrame, pedido: DataFrame, detalle: DataFrame,
                              k: int = 5) -> DataFrame:
    """Within each standardized country, the ``k`` customers billed the most."""
    countries = standardize_values(cliente.select("id_cliente", "pais"), "pais", alias_pais)
    billed = _billed_per_customer(pedido, detalle)
    j = billed.join(countries.select("id_cliente", "pais"), "id_cliente").select(
        "pais", "id_cliente", F.col("facturado").cast(SUM_TYPE).alias("importe"))
    ranked = top_k_per_group(j, ["pais"], [F.col("importe").desc(), F.col("id_cliente").asc()], k,
                             salt_on=["id_cliente"])
    return ranked.select("pais", "rango", "id_cliente", "importe")


TOP_CUSTOMERS_PER_COUNTRY_SQL = _BILLED_LINES_SQL + """,
c AS (SELECT c.id_cliente, CASE WHEN a.alias IS NOT NULL THEN a.pais ELSE trim(c.pais) END AS pais
      FROM cliente c LEFT JOIN alias_pais a ON a.alias = lower(trim(c.pais))),
s AS (SELECT id_cliente, CAST(sum(importe) AS DECIMAL(38,2)) AS importe FROM b GROUP BY 1),
r AS (SELECT c.pais, CAST(row_number() OVER (PARTITION BY c.pais ORDER BY s.importe DESC, s.id_cliente) AS INT) AS rango,
             s.id_cliente, s.importe FROM s JOIN c ON s.id_cliente = c.id_cliente)
SELECT * FROM r WHERE rango <= 5
"""


def top_customers_per_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_per_country(*[read_table(spark, data_dir, n)
                                       for n in ("cliente", "alias_pais", "pedido", "detalle_pedido")])


# ---------------------------------------------------------------- balances and payments


def reconcile_balances(pedido: DataFrame, detalle: DataFrame, pago: DataFrame) -> DataFrame:
    """Billed against paid per customer id; payments are never joined to lines."""
    billed = _billed_per_customer(pedido, detalle)
    paid = _paid_per_customer(pago)
    j = billed.join(paid, "id_cliente", "full")
    fact, pag = as_money("facturado"), as_money("pagado")
    return j.select("id_cliente", fact.alias("facturado"), pag.alias("pagado"), (fact - pag).cast(SUM_TYPE).alias("saldo"))


RECONCILE_BALANCES_SQL = _BILLED_LINES_SQL + """,
f AS (SELECT id_cliente, sum(importe) AS facturado FROM b GROUP BY 1),
g AS (SELECT id_cliente, sum(total) AS pagado FROM (SELECT DISTINCT * FROM pago) GROUP BY 1)
SELECT coalesce(f.id_cliente, g.id_cliente) AS id_cliente, CAST(coalesce(facturado, 0) AS DECIMAL(38,2)) AS facturado,
       CAST(coalesce(pagado, 0) AS DECIMAL(38,2)) AS pagado,
       CAST(coalesce(facturado, 0) - coalesce(pagado, 0) AS DECIMAL(38,2)) AS saldo
FROM f FULL JOIN g ON f.id_cliente = g.id_cliente
"""


def reconcile_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_balances(*[read_table(spark, data_dir, n) for n in ("pedido", "detalle_pedido", "pago")])


def credit_limit_breaches(cliente: DataFrame, pedido: DataFrame, detalle: DataFrame, pago: DataFrame) -> DataFrame:
    """Customers whose outstanding balance exceeds their credit limit."""
    balances = reconcile_balances(pedido, detalle, pago).select("id_cliente", "saldo")
    limits = cliente.where(F.col("limite_credito").isNotNull()).select("id_cliente", "limite_credito")
    j = limits.join(balances, "id_cliente", "left").withColumn("saldo", as_money("saldo"))
    return j.where(F.col("saldo") > F.col("limite_credito")).select(
        "id_cliente", "limite_credito", "saldo", (F.col("saldo") - F.col("limite_credito")).cast(SUM_TYPE).alias("exceso"))


CREDIT_LIMIT_BREACHES_SQL = _BILLED_LINES_SQL + """,
f AS (SELECT id_cliente, sum(importe) AS facturado FROM b GROUP BY 1),
g AS (SELECT id_cliente, sum(total) AS pagado FROM (SELECT DISTINCT * FROM pago) GROUP BY 1),
r AS (SELECT coalesce(f.id_cliente, g.id_cliente) AS id_cliente, coalesce(facturado, 0) - coalesce(pagado, 0) AS saldo
      FROM f FULL JOIN g ON f.id_cliente = g.id_cliente)
SELECT c.id_cliente, c.limite_credito, CAST(coalesce(r.saldo, 0) AS DECIMAL(38,2)) AS saldo,
       CAST(coalesce(r.saldo, 0) - c.limite_credito AS DECIMAL(38,2)) AS exceso
FROM cliente c LEFT JOIN r ON c.id_cliente = r.id_cliente
WHERE c.limite_credito IS NOT NULL AND coalesce(r.saldo, 0) > c.limite_credito
"""


def credit_limit_breaches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_limit_breaches(*[read_table(spark, data_dir, n)
                                   for n in ("cliente", "pedido", "detalle_pedido", "pago")])


def payment_method_summary(pago: DataFrame) -> DataFrame:
    """Payments, paying customers, amount and refunds per normalized method and year."""
    p = pago.select("id_pago", "id_cliente", "forma_pago", "fecha_pago", "total").dropDuplicates(["id_pago"])
    p = p.select(canonical("forma_pago", PAYMENT_METHODS).alias("forma_pago"), _year("fecha_pago").alias("anio"),
                 "id_cliente", "total")
    per_customer = p.groupBy("forma_pago", "anio", "id_cliente").agg(
        F.count(F.lit(1)).alias("pagos"), F.sum("total").alias("importe"),
        F.sum(F.when(F.col("total") < 0, 1).otherwise(0)).alias("reembolsos"))
    return per_customer.groupBy("forma_pago", "anio").agg(
        F.sum("pagos").cast("long").alias("pagos"), F.count(F.lit(1)).alias("clientes"),
        F.sum("importe").cast(SUM_TYPE).alias("importe"), F.sum("reembolsos").cast("long").alias("reembolsos"))


PAYMENT_METHOD_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM pago)
SELECT CASE WHEN lower(trim(forma_pago)) = 'paypal' THEN 'PayPal'
            WHEN lower(trim(forma_pago)) = 'transferencia' THEN 'Transferencia'
            WHEN lower(trim(forma_pago)) = 'cheque' THEN 'Cheque' ELSE trim(forma_pago) END AS forma_pago,
       CAST(year(fecha_pago) AS INT) AS anio, count(*) AS pagos, count(DISTINCT id_cliente) AS clientes,
       CAST(sum(total) AS DECIMAL(38,2)) AS importe, CAST(sum(CASE WHEN total < 0 THEN 1 ELSE 0 END) AS BIGINT) AS reembolsos
FROM p GROUP BY 1, 2
"""


def payment_method_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_method_summary(read_table(spark, data_dir, "pago"))


def late_deliveries(pedido: DataFrame) -> DataFrame:
    """Delivered orders that arrived after their due date."""
    delayed = F.datediff("fecha_entrega", "fecha_esperada")
    return pedido.where(status_is("estado", "entregado") & (F.col("fecha_entrega") > F.col("fecha_esperada"))) \
        .select("id_pedido", "id_cliente", "fecha_esperada", "fecha_entrega", delayed.cast("int").alias("dias_retraso"))


LATE_DELIVERIES_SQL = """
SELECT id_pedido, id_cliente, fecha_esperada, fecha_entrega,
       CAST(date_diff('day', fecha_esperada, fecha_entrega) AS INT) AS dias_retraso
FROM pedido WHERE lower(trim(estado)) = 'entregado' AND fecha_entrega > fecha_esperada
"""


def late_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_deliveries(read_table(spark, data_dir, "pedido"))


# ---------------------------------------------------------------- products


def product_margin(producto: DataFrame) -> DataFrame:
    """Unit margin between sale and supplier price per product, flagging zero cost."""
    margen = (F.col("precio_venta") - F.col("precio_proveedor")).cast("decimal(16,2)")
    pct = F.when(F.col("precio_venta") == 0, None).otherwise(margen.cast("double") / F.col("precio_venta").cast("double"))
    cero = F.when(F.col("precio_proveedor").isNull(), None).otherwise(F.col("precio_proveedor") == 0)
    return producto.select("id_producto", "precio_venta", "precio_proveedor", margen.alias("margen"),
                           pct.alias("margen_pct"), cero.alias("coste_cero"))


PRODUCT_MARGIN_SQL = """
SELECT id_producto, precio_venta, precio_proveedor, CAST(precio_venta - precio_proveedor AS DECIMAL(16,2)) AS margen,
       CASE WHEN precio_venta = 0 THEN NULL
            ELSE CAST(precio_venta - precio_proveedor AS DOUBLE) / CAST(precio_venta AS DOUBLE) END AS margen_pct,
       CASE WHEN precio_proveedor IS NULL THEN NULL ELSE precio_proveedor = 0 END AS coste_cero
FROM producto
"""


def product_margin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_margin(read_table(spark, data_dir, "producto"))


def stock_coverage(producto: DataFrame, pedido: DataFrame, detalle: DataFrame,
                   year: int = REFERENCE_DATE.year) -> DataFrame:
    """Days of stock at the rate of units sold in ``year``."""
    orders = pedido.where(F.year("fecha_pedido") == year)
    lines = billed_lines(detalle, orders)
    sold = lines.groupBy("id_producto").agg(F.sum("cantidad").cast("long").alias("unidades"))
    j = producto.select("id_producto", "cantidad_en_stock").join(sold, "id_producto", "left")
    units = F.coalesce("unidades", F.lit(0)).cast("long")
    cover = F.when(units == 0, None).otherwise(F.col("cantidad_en_stock").cast("double") * 365.0 / units)
    return j.select("id_producto", "cantidad_en_stock", units.alias(f"unidades_{year}"), cover.alias("dias_cobertura"))


STOCK_COVERAGE_SQL = _BILLED_LINES_SQL + """,
s AS (SELECT id_producto, sum(cantidad) AS u FROM b WHERE year(fecha_pedido) = 2023 GROUP BY 1)
SELECT p.id_producto, p.cantidad_en_stock, CAST(coalesce(s.u, 0) AS BIGINT) AS unidades_2023,
       CASE WHEN coalesce(s.u, 0) = 0 THEN NULL ELSE CAST(p.cantidad_en_stock AS DOUBLE) * 365.0 / s.u END AS dias_cobertura
FROM producto p LEFT JOIN s ON p.id_producto = s.id_producto
"""


def stock_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_coverage(*[read_table(spark, data_dir, n) for n in ("producto", "pedido", "detalle_pedido")])


def price_deviation_lines(detalle: DataFrame, producto: DataFrame) -> DataFrame:
    """Order lines charged at a price other than the catalogue price."""
    lines = unique_lines(detalle).select("id_detalle_pedido", "id_producto", "precio_unidad")
    j = lines.join(producto.select("id_producto", "precio_venta"), "id_producto")
    ratio = F.when(F.col("precio_venta") == 0, None).otherwise(
        F.col("precio_unidad").cast("double") / F.col("precio_venta").cast("double"))
    return j.where(F.col("precio_unidad") != F.col("precio_venta")).select(
        "id_detalle_pedido", "id_producto", "precio_unidad", "precio_venta",
        (F.col("precio_unidad") - F.col("precio_venta")).cast("decimal(16,2)").alias("diferencia"), ratio.alias("ratio"))


PRICE_DEVIATION_LINES_SQL = """
WITH l AS (SELECT DISTINCT id_detalle_pedido, id_producto, precio_unidad FROM detalle_pedido)
SELECT l.id_detalle_pedido, l.id_producto, l.precio_unidad, p.precio_venta,
       CAST(l.precio_unidad - p.precio_venta AS DECIMAL(16,2)) AS diferencia,
       CASE WHEN p.precio_venta = 0 THEN NULL ELSE CAST(l.precio_unidad AS DOUBLE) / CAST(p.precio_venta AS DOUBLE) END AS ratio
FROM l JOIN producto p ON l.id_producto = p.id_producto WHERE l.precio_unidad <> p.precio_venta
"""


def price_deviation_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_deviation_lines(read_table(spark, data_dir, "detalle_pedido"), read_table(spark, data_dir, "producto"))


def supplier_sales(producto: DataFrame, pedido: DataFrame, detalle: DataFrame) -> DataFrame:
    """Revenue, units and products sold per supplier (matched on a case- and space-free key) and year."""
    products = producto.select("id_producto", name_key("proveedor").alias("proveedor"))
    lines = billed_lines(detalle, pedido, "fecha_pedido").join(products, "id_producto")
    per_product = lines.groupBy("proveedor", _year("fecha_pedido").alias("anio"), "id_producto").agg(
        F.sum("cantidad").alias("unidades"), F.sum("importe").alias("importe"))
    return per_product.groupBy("proveedor", "anio").agg(
        F.count(F.lit(1)).alias("productos"), F.sum("unidades").cast("long").alias("unidades"),
        F.sum("importe").cast(SUM_TYPE).alias("importe"))


SUPPLIER_SALES_SQL = _BILLED_LINES_SQL + r""",
p AS (SELECT id_producto, nullif(lower(trim(regexp_replace(proveedor, '[ \t\r\n]+', ' ', 'g'))), '') AS proveedor
      FROM producto)
SELECT p.proveedor, CAST(year(b.fecha_pedido) AS INT) AS anio, count(DISTINCT b.id_producto) AS productos,
       CAST(sum(b.cantidad) AS BIGINT) AS unidades, CAST(sum(b.importe) AS DECIMAL(38,2)) AS importe
FROM b JOIN p ON b.id_producto = p.id_producto GROUP BY 1, 2
"""


def supplier_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_sales(*[read_table(spark, data_dir, n) for n in ("producto", "pedido", "detalle_pedido")])


def office_headcount(oficina: DataFrame, empleado: DataFrame, cliente: DataFrame) -> DataFrame:
    """Employees, active sales representatives and represented customers per office."""
    reps = cliente.where(F.col("id_empleado_rep_ventas").isNotNull()).groupBy(
        F.col("id_empleado_rep_ventas").alias("id_empleado")).agg(
        F.countDistinct("id_cliente").alias("clientes"))
    staff = empleado.select("id_empleado", "id_oficina").dropDuplicates(["id_empleado", "id_oficina"])
    per_emp = staff.join(reps, "id_empleado", "left")
    per_office = per_emp.groupBy("id_oficina").agg(
        F.count(F.lit(1)).alias("empleados"),
        F.count("clientes").alias("representantes"),
        F.sum("clientes").alias("clientes"))
    out = oficina.select("id_oficina", "descripcion").join(per_office, "id_oficina", "left")
    return out.select("id_oficina", "descripcion",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("empleados", "representantes", "clientes")])


OFFICE_HEADCOUNT_SQL = """
WITH r AS (SELECT id_empleado_rep_ventas AS id_empleado, count(DISTINCT id_cliente) AS clientes
           FROM cliente WHERE id_empleado_rep_ventas IS NOT NULL GROUP BY 1),
e AS (SELECT DISTINCT id_empleado, id_oficina FROM empleado)
SELECT o.id_oficina, o.descripcion, count(e.id_empleado) AS empleados, count(r.id_empleado) AS representantes,
       CAST(coalesce(sum(r.clientes), 0) AS BIGINT) AS clientes
FROM oficina o LEFT JOIN e ON e.id_oficina = o.id_oficina LEFT JOIN r ON r.id_empleado = e.id_empleado
GROUP BY 1, 2
"""


def office_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return office_headcount(*[read_table(spark, data_dir, n) for n in ("oficina", "empleado", "cliente")])


# ---------------------------------------------------------------- delivery and cash flow


def on_time_delivery_by_office_year(pedido: DataFrame, cliente: DataFrame, empleado: DataFrame) -> DataFrame:
    """Delivered orders and the share delivered by their due date, per office of the customer's representative.

    Delivered means status entregado (trimmed, any case) with a delivery date;
    the office is null when the customer has no known representative.
    """
    delivered = pedido.where(status_is("estado", "entregado") & F.col("fecha_entrega").isNotNull()).select(
        "id_cliente", _year("fecha_pedido").alias("anio"),
        (F.col("fecha_entrega") <= F.col("fecha_esperada")).cast("int").alias("_on_time"))
    reps = cliente.select("id_cliente", "id_empleado_rep_ventas").dropDuplicates(["id_cliente"])
    offices = empleado.select(F.col("id_empleado").alias("id_empleado_rep_ventas"), "id_oficina") \
        .dropDuplicates(["id_empleado_rep_ventas"])
    j = delivered.join(reps, "id_cliente", "left").join(offices, "id_empleado_rep_ventas", "left")
    out = j.groupBy("id_oficina", "anio").agg(F.count(F.lit(1)).alias("entregados"),
                                              F.sum("_on_time").cast("long").alias("a_tiempo"))
    return out.withColumn("tasa", F.col("a_tiempo") / F.col("entregados"))


ON_TIME_DELIVERY_BY_OFFICE_YEAR_SQL = """
SELECT e.id_oficina, CAST(year(p.fecha_pedido) AS INT) AS anio, count(*) AS entregados,
       CAST(sum(CASE WHEN p.fecha_entrega <= p.fecha_esperada THEN 1 ELSE 0 END) AS BIGINT) AS a_tiempo,
       sum(CASE WHEN p.fecha_entrega <= p.fecha_esperada THEN 1 ELSE 0 END) / count(*) AS tasa
FROM pedido p LEFT JOIN cliente c ON p.id_cliente = c.id_cliente
LEFT JOIN empleado e ON e.id_empleado = c.id_empleado_rep_ventas
WHERE lower(trim(p.estado)) = 'entregado' AND p.fecha_entrega IS NOT NULL
GROUP BY 1, 2
"""


def on_time_delivery_by_office_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_time_delivery_by_office_year(*[read_table(spark, data_dir, n) for n in ("pedido", "cliente", "empleado")])


def monthly_cash_flow(pedido: DataFrame, detalle: DataFrame, pago: DataFrame) -> DataFrame:
    """Per calendar month: amount billed on non-rejected orders placed, amount paid, and their difference.

    Billing is dated by the order, payment by the payment; each side is
    aggregated on its own before the two monthly series are joined.
    """
    billed = billed_lines(detalle, pedido, "fecha_pedido").groupBy(
        _year("fecha_pedido").alias("anio"), _month("fecha_pedido").alias("mes")).agg(F.sum("importe").alias("_f"))
    paid = pago.select("id_pago", "fecha_pago", "total").dropDuplicates(["id_pago"]).groupBy(
        _year("fecha_pago").alias("anio"), _month("fecha_pago").alias("mes")).agg(F.sum("total").alias("_p"))
    j = billed.join(paid, ["anio", "mes"], "full")
    fact, pag = as_money("_f"), as_money("_p")
    return j.select("anio", "mes", fact.alias("facturado"), pag.alias("cobrado"),
                    (fact - pag).cast(SUM_TYPE).alias("diferencia"))


MONTHLY_CASH_FLOW_SQL = _BILLED_LINES_SQL + """,
f AS (SELECT CAST(year(fecha_pedido) AS INT) AS anio, CAST(month(fecha_pedido) AS INT) AS mes, sum(importe) AS v
      FROM b GROUP BY 1, 2),
g AS (SELECT CAST(year(fecha_pago) AS INT) AS anio, CAST(month(fecha_pago) AS INT) AS mes, sum(total) AS v
      FROM (SELECT DISTINCT * FROM pago) GROUP BY 1, 2)
SELECT coalesce(f.anio, g.anio) AS anio, coalesce(f.mes, g.mes) AS mes,
       CAST(coalesce(f.v, 0) AS DECIMAL(38,2)) AS facturado, CAST(coalesce(g.v, 0) AS DECIMAL(38,2)) AS cobrado,
       CAST(coalesce(f.v, 0) - coalesce(g.v, 0) AS DECIMAL(38,2)) AS diferencia
FROM f FULL JOIN g ON f.anio = g.anio AND f.mes = g.mes
"""


def monthly_cash_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_cash_flow(*[read_table(spark, data_dir, n) for n in ("pedido", "detalle_pedido", "pago")])
