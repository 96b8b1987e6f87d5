"""Data-quality jobs: numbering, defaults, rule checks, profiles, duplicates and cleaning.

Each job takes DataFrames (or, as ``*_job``, a folder of tables) and returns
the rows a data steward acts on.  All work is built-in Spark expressions;
repeated keys and large groups are handled by partial aggregation or the
skew-safe scan rather than by one task per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..functions.sizes import size_bounds
from ..functions.status import canonical, status_is
from ..functions.text import clean_text as clean_expr
from ..functions.text import has_mojibake, repair_double_utf8
from ..operators.constraints import ERRORS, apply_defaults, check_rules, length_violations, orphans
from ..operators.hierarchy import accept_chains
from ..operators.scan import assign_identity, ordered_scan
from ..operators.standardize import standardize_values
from ..session import new_work_dir
from ..sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# ---------------------------------------------------------------- identity and defaults

PAYMENT_ORDER = ["fecha_pago", "id_transaccion", "id_pago", "id_cliente", "total", "forma_pago"]


def number_payments(pago: DataFrame) -> DataFrame:
    """Every payment row numbered densely from 1 in (date, transaction, id, customer, total, method) order."""
    numbered = assign_identity(pago, "numero", PAYMENT_ORDER)
    return numbered.select("numero", "id_pago")


ASSIGN_IDENTITY_SQL = """
SELECT row_number() OVER (ORDER BY fecha_pago, id_transaccion, id_pago, id_cliente, total, forma_pago) AS numero, id_pago
FROM pago
"""


def assign_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_payments(read_table(spark, data_dir, "pago"))


PRODUCT_SOURCE_COLUMNS = ["id_producto", "codigo_producto", "nombre", "categoria", "proveedor",
                          "cantidad_en_stock", "precio_venta"]


def complete_products(partial: DataFrame) -> DataFrame:
    """Products from a source that omits optional columns, completed with declared defaults."""
    return apply_defaults(partial, retail.PRODUCTO)


APPLY_DEFAULTS_SQL = """
SELECT id_producto, codigo_producto, nombre, categoria, CAST(NULL AS VARCHAR) AS dimensiones, proveedor,
       CAST(NULL AS VARCHAR) AS descripcion, cantidad_en_stock, precio_venta, CAST(NULL AS DECIMAL(15,2)) AS precio_proveedor
FROM producto
"""


def apply_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    partial = read_table(spark, data_dir, "producto").select(*PRODUCT_SOURCE_COLUMNS)
    return complete_products(partial)


# ---------------------------------------------------------------- rule checks


def customer_length_violations(cliente: DataFrame) -> DataFrame:
    return length_violations(cliente, "id_cliente", retail.CLIENTE.limits)


CHECK_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT id_cliente, '{c}' AS columna, CAST(length(rtrim({c})) AS INT) AS longitud, {n} AS limite "
    f"FROM cliente WHERE length(rtrim({c})) > {n}" for c, n in retail.CLIENTE.limits.items())


def check_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_length_violations(read_table(spark, data_dir, "cliente"))


def repeated_line_numbers(detalle: DataFrame) -> DataFrame:
    """Order lines repeating (order, line number): all but the first by id, then other columns.

    Keys are counted first, so only the lines of repeated keys are put in order.  Nulls in a key count as equal.
    """
    repeated = detalle.groupBy("id_pedido", "numero_linea").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1") \
        .select(F.col("id_pedido").alias("_order"), F.col("numero_linea").alias("_number"))
    lines = detalle.join(repeated, F.col("id_pedido").eqNullSafe(F.col("_order"))
                         & F.col("numero_linea").eqNullSafe(F.col("_number")), "left_semi")
    order = ["id_detalle_pedido", "id_producto", "cantidad", "precio_unidad"]
    scanned = ordered_scan(lines, order, ["id_pedido", "numero_linea"])
    return scanned.where(F.col("_n") > 1).select("id_detalle_pedido", "id_pedido", "numero_linea")


CHECK_PRIMARY_KEY_SQL = """
SELECT id_detalle_pedido, id_pedido, numero_linea FROM (
  SELECT *, row_number() OVER (PARTITION BY id_pedido, numero_linea
                               ORDER BY id_detalle_pedido, id_producto, cantidad, precio_unidad) AS rn
  FROM detalle_pedido) WHERE rn > 1
"""


def check_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_line_numbers(read_table(spark, data_dir, "detalle_pedido"))


def missing_parents(child: DataFrame, child_id: str, checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Child rows whose non-null reference matches no parent: child id, columna, valor.

    ``checks`` lists (child column, parent table, parent key).
    """
    parts = []
    for column, parent, parent_key in checks:
        parts.append(orphans(child, column, parent, parent_key).select(child_id, F.lit(column).alias("columna"), F.col(column).cast("long").alias("valor")))
    return reduce(DataFrame.unionByName, parts)


CHECK_FOREIGN_KEY_SQL = """
SELECT id_detalle_pedido, 'id_pedido' AS columna, id_pedido AS valor FROM detalle_pedido
WHERE id_pedido IS NOT NULL AND id_pedido NOT IN (SELECT id_pedido FROM pedido WHERE id_pedido IS NOT NULL)
UNION ALL
SELECT id_detalle_pedido, 'id_producto', id_producto FROM detalle_pedido
WHERE id_producto IS NOT NULL AND id_producto NOT IN (SELECT id_producto FROM producto WHERE id_producto IS NOT NULL)
"""


def check_foreign_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    detalle, pedido, producto = _read(spark, data_dir, "detalle_pedido", "pedido", "producto")
    return missing_parents(detalle, "id_detalle_pedido",
                           [("id_pedido", pedido, "id_pedido"), ("id_producto", producto, "id_producto")])


def order_rule_breaks(pedido: DataFrame) -> DataFrame:
    """Orders breaking any date or status rule, with the sorted rule names.

    A rule fails only when its condition is true; comparisons with null pass.
    """
    rules = {
        "due_before_placed": F.col("fecha_esperada") < F.col("fecha_pedido"),
        "delivered_before_placed": F.col("fecha_entrega") < F.col("fecha_pedido"),
        "delivered_without_date": status_is("estado", "entregado") & F.col("fecha_entrega").isNull(),
        "pending_with_date": status_is("estado", "pendiente") & F.col("fecha_entrega").isNotNull(),
        "rejected_with_date": status_is("estado", "rechazado") & F.col("fecha_entrega").isNotNull(),
    }
    checked = check_rules(pedido.select("id_pedido", "fecha_pedido", "fecha_esperada", "fecha_entrega", "estado"), rules)
    return checked.where(F.size(ERRORS) > 0).select("id_pedido", F.array_join(F.array_sort(ERRORS), ",").alias("reglas"))


CHECK_RULES_SQL = """
SELECT id_pedido, array_to_string(list_sort(r), ',') AS reglas FROM (
  SELECT id_pedido, list_filter([
    CASE WHEN fecha_esperada < fecha_pedido THEN 'due_before_placed' END,
    CASE WHEN fecha_entrega < fecha_pedido THEN 'delivered_before_placed' END,
    CASE WHEN lower(trim(estado)) = 'entregado' AND fecha_entrega IS NULL THEN 'delivered_without_date' END,
    CASE WHEN lower(trim(estado)) = 'pendiente' AND fecha_entrega IS NOT NULL THEN 'pending_with_date' END,
    CASE WHEN lower(trim(estado)) = 'rechazado' AND fecha_entrega IS NOT NULL THEN 'rejected_with_date' END
  ], lambda x: x IS NOT NULL) AS r FROM pedido) WHERE len(r) > 0
"""


def check_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_rule_breaks(read_table(spark, data_dir, "pedido"))


def rejected_bosses(empleado: DataFrame) -> DataFrame:
    """Employees whose boss chain does not reach a root through smaller accepted ids."""
    nodes = empleado.select("id_empleado", "id_jefe").dropDuplicates(["id_empleado"]) \
        .withColumn("_good", F.lit(True))
    chains = accept_chains(nodes, "id_empleado", "id_jefe", "_good")
    out = chains.where(~F.col("_accepted")).join(nodes.select("id_empleado", "id_jefe"), "id_empleado")
    return out.select("id_empleado", "id_jefe", F.col("_parent_status").alias("motivo"))


CHECK_SELF_REFERENCE_SQL = """
WITH RECURSIVE acc AS (
  SELECT id_empleado AS id FROM empleado WHERE id_jefe IS NULL OR id_jefe = id_empleado
  UNION
  SELECT e.id_empleado FROM empleado e JOIN acc a ON e.id_jefe = a.id WHERE e.id_jefe < e.id_empleado)
SELECT id_empleado, id_jefe,
       CASE WHEN id_jefe NOT IN (SELECT id_empleado FROM empleado) THEN 'missing'
            WHEN id_jefe > id_empleado THEN 'later' ELSE 'cascade' END AS motivo
FROM empleado WHERE id_empleado NOT IN (SELECT id FROM acc)
"""


def check_self_reference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_bosses(read_table(spark, data_dir, "empleado"))


# ---------------------------------------------------------------- profiles and duplicates


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls, blanks, exact distinct values and longest text of every column.

    The table is unpivoted to (column, value) and counted per distinct value
    first (a partial aggregation that also absorbs hot values), then per column.
    """
    strings = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    cells = [F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"), F.lit(c in strings).alias("s"))
             for c in df.columns]
    long = df.select(F.explode(F.array(*cells)).alias("_x")).select("_x.c", "_x.v", "_x.s")
    per_value = long.groupBy("c", "v", "s").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("s") & F.col("v").isNotNull() & (F.trim(F.col("v")) == "")
    per_col = per_value.groupBy("c").agg(
        F.sum("n").alias("filas"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulos"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("vacios"),
        F.count("v").alias("distintos"),
        F.max(F.when(F.col("s"), F.char_length("v"))).alias("longitud_max"),
    )
    return per_col.select(
        F.lit(table).alias("tabla"), F.col("c").alias("columna"), F.col("filas").cast("long"),
        F.col("nulos").cast("long"), F.col("vacios").cast("long"), F.col("distintos").cast("long"),
        F.col("longitud_max").cast("int"),
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])


def _profile_sql() -> str:
    parts = []
    for spec in retail.TABLES:
        for c in spec.columns:
            is_str = c.dtype.simpleString() == "string"
            blank = f"count(*) FILTER (WHERE trim({c.name}) = '')" if is_str else "0"
            longest = f"max(length({c.name}))" if is_str else "CAST(NULL AS INT)"
            parts.append(f"SELECT '{spec.name}' AS tabla, '{c.name}' AS columna, count(*) AS filas, "
                         f"count(*) - count({c.name}) AS nulos, CAST({blank} AS BIGINT) AS vacios, "
                         f"count(DISTINCT {c.name}) AS distintos, CAST({longest} AS INT) AS longitud_max "
                         f"FROM {spec.name}")
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()


def profile_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns({n: read_table(spark, data_dir, n) for n in retail.TABLE_NAMES})


def exact_duplicates(df: DataFrame, table: str) -> DataFrame:
    """Groups of rows equal in every column (nulls equal) that occur more than once."""
    first = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copias"))
    return groups.where(F.col("copias") > 1).select(F.lit(table).alias("tabla"), F.col(first).cast("long").alias("id"),
                                                    F.col("copias").cast("long"))


EXACT_DUPLICATE_ROWS_SQL = """
SELECT 'detalle_pedido' AS tabla, id_detalle_pedido AS id, count(*) AS copias FROM detalle_pedido
GROUP BY id_detalle_pedido, id_pedido, id_producto, cantidad, precio_unidad, numero_linea HAVING count(*) > 1
UNION ALL
SELECT 'pago', id_pago, count(*) FROM pago
GROUP BY id_pago, id_cliente, forma_pago, id_transaccion, fecha_pago, total HAVING count(*) > 1
"""


def exact_duplicate_rows_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report repeated rows of order lines and payments and write both tables with one copy of each row."""
    detalle, pago = _read(spark, data_dir, "detalle_pedido", "pago")
    target = out_dir or new_work_dir(spark, "tallo-deduplicated")
    detalle.dropDuplicates().write.mode("overwrite").parquet(f"{target}/detalle_pedido")
    pago.dropDuplicates().write.mode("overwrite").parquet(f"{target}/pago")
    return exact_duplicates(detalle, "detalle_pedido").unionByName(exact_duplicates(pago, "pago"))


def shared_values(df: DataFrame, value: str, key: str, count_name: str, ids_name: str,
                  amount: str | None = None, amount_name: str | None = None) -> DataFrame:
    """Values held by two or more distinct keys, with the keys ascending (and their summed amount)."""
    pairs = df.select(value, key, *([amount] if amount else [])).dropDuplicates([value, key])
    aggs = [F.count(F.lit(1)).alias(count_name), F.array_sort(F.collect_list(key)).alias(ids_name)]
    if amount:
        aggs.append(F.sum(amount).cast("decimal(38,2)").alias(amount_name))
    return pairs.groupBy(value).agg(*aggs).where(F.col(count_name) > 1)


DUPLICATE_PRODUCT_CODES_SQL = """
SELECT codigo_producto, count(DISTINCT id_producto) AS productos, list_sort(list(DISTINCT id_producto)) AS ids
FROM producto GROUP BY 1 HAVING count(DISTINCT id_producto) > 1
"""


def duplicate_product_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_values(read_table(spark, data_dir, "producto"), "codigo_producto", "id_producto", "productos", "ids")


REPEATED_TRANSACTION_IDS_SQL = """
WITH p AS (SELECT DISTINCT id_transaccion, id_pago, total FROM pago)
SELECT id_transaccion, count(*) AS pagos, list_sort(list(id_pago)) AS ids, CAST(sum(total) AS DECIMAL(38,2)) AS importe
FROM p GROUP BY 1 HAVING count(*) > 1
"""


def repeated_transaction_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pago = read_table(spark, data_dir, "pago").dropDuplicates(["id_pago"])
    return shared_values(pago, "id_transaccion", "id_pago", "pagos", "ids", "total", "importe")


def status_spellings(pedido: DataFrame, pago: DataFrame) -> DataFrame:
    """Each raw spelling of order status and payment method, its canonical value and row count."""
    def one(df, table, column, canon):
        counts = df.groupBy(F.col(column).alias("valor_original")).agg(F.count(F.lit(1)).alias("filas"))
        return counts.select(F.lit(table).alias("tabla"), "valor_original",
                             canonical("valor_original", canon).alias("valor"), "filas")
    return one(pedido, "pedido", "estado", retail.ORDER_STATUSES).unionByName(
        one(pago, "pago", "forma_pago", retail.PAYMENT_METHODS))


NORMALIZE_STATUS_VALUES_SQL = """
SELECT 'pedido' AS tabla, estado AS valor_original,
       CASE WHEN lower(trim(estado)) = 'entregado' THEN 'Entregado' WHEN lower(trim(estado)) = 'pendiente' THEN 'Pendiente'
            WHEN lower(trim(estado)) = 'rechazado' THEN 'Rechazado' ELSE trim(estado) END AS valor, count(*) AS filas
FROM pedido GROUP BY 2
UNION ALL
SELECT 'pago', forma_pago,
       CASE WHEN lower(trim(forma_pago)) = 'paypal' THEN 'PayPal' WHEN lower(trim(forma_pago)) = 'transferencia' THEN 'Transferencia'
            WHEN lower(trim(forma_pago)) = 'cheque' THEN 'Cheque' ELSE trim(forma_pago) END, count(*)
FROM pago GROUP BY 2
"""


def normalize_status_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_spellings(*_read(spark, data_dir, "pedido", "pago"))


# ---------------------------------------------------------------- cleaning


def clean_product_text(producto: DataFrame) -> DataFrame:
    return producto.select("id_producto", clean_expr("nombre").alias("nombre"), clean_expr("descripcion").alias("descripcion"))


_CLEAN_SQL = r"""nullif(trim(regexp_replace(replace(regexp_replace({c}, '\\+"', '"', 'g'), '\r\n', ' '), '[ \t\r\n]+', ' ', 'g')), '')"""
CLEAN_TEXT_SQL = ("SELECT id_producto, " + _CLEAN_SQL.format(c="nombre") + " AS nombre, "
                  + _CLEAN_SQL.format(c="descripcion") + " AS descripcion FROM producto")


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_product_text(read_table(spark, data_dir, "producto"))


def encoding_repairs(df: DataFrame, table: str, key: str, column: str) -> DataFrame:
    """Rows whose text changes under the double-encoding repair or still holds 'Ã'/'Â'."""
    fixed = df.select(F.col(key).cast("long").alias("id"), F.col(column).alias("original"),
                      repair_double_utf8(column).alias("reparado"))
    fixed = fixed.withColumn("sin_reparar", has_mojibake("reparado"))
    return fixed.where(F.col("original").isNotNull() & ((F.col("original") != F.col("reparado")) | F.col("sin_reparar"))) \
        .select(F.lit(table).alias("tabla"), "id", "original", "reparado", "sin_reparar")


def repair_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cliente, producto = _read(spark, data_dir, "cliente", "producto")
    return encoding_repairs(cliente, "cliente", "id_cliente", "nombre_cliente").unionByName(
        encoding_repairs(producto, "producto", "id_producto", "nombre"))


def standardize_countries(cliente: DataFrame, alias_pais: DataFrame) -> DataFrame:
    return standardize_values(cliente.select("id_cliente", "pais"), "pais", alias_pais)


STANDARDIZE_COUNTRIES_SQL = """
SELECT c.id_cliente, CASE WHEN a.alias IS NOT NULL THEN a.pais ELSE trim(c.pais) END AS pais, a.alias IS NOT NULL AS mapeado
FROM cliente c LEFT JOIN alias_pais a ON a.alias = lower(trim(c.pais))
"""


def standardize_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_countries(*_read(spark, data_dir, "cliente", "alias_pais"))


def product_sizes(producto: DataFrame) -> DataFrame:
    return producto.select("id_producto", size_bounds("dimensiones").alias("_s")).select(
        "id_producto", "_s.bajo", "_s.alto", "_s.tipo")


PARSE_SIZE_RANGE_SQL = r"""
WITH s AS (SELECT id_producto, trim(dimensiones) AS d FROM producto),
p AS (SELECT id_producto, d,
        regexp_full_match(d, '(\d+(?:[.,]\d+)?) *[-/] *(\d+(?:[.,]\d+)?)') AS is_range,
        regexp_full_match(d, '\d+(?:[.,]\d+)?') AS is_single,
        TRY_CAST(replace(regexp_extract(d, '^(\d+(?:[.,]\d+)?) *[-/] *(\d+(?:[.,]\d+)?)$', 1), ',', '.') AS DOUBLE) AS a,
        TRY_CAST(replace(regexp_extract(d, '^(\d+(?:[.,]\d+)?) *[-/] *(\d+(?:[.,]\d+)?)$', 2), ',', '.') AS DOUBLE) AS b
      FROM s WHERE d IS NOT NULL AND d <> '')
SELECT s.id_producto,
  CASE WHEN p.is_range THEN least(a, b) WHEN p.is_single THEN CAST(replace(p.d, ',', '.') AS DOUBLE) END AS bajo,
  CASE WHEN p.is_range THEN greatest(a, b) WHEN p.is_single THEN CAST(replace(p.d, ',', '.') AS DOUBLE) END AS alto,
  CASE WHEN p.id_producto IS NULL THEN 'missing' WHEN p.is_range AND a > b THEN 'reversed' WHEN p.is_range THEN 'range'
       WHEN p.is_single THEN 'single' ELSE 'text' END AS tipo
FROM s LEFT JOIN p ON s.id_producto = p.id_producto
"""


def parse_size_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sizes(read_table(spark, data_dir, "producto"))
