"""Clean the order-entry tables, merge what they hold twice, and load the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import retail
from ..functions.status import canonical
from ..functions.text import clean_text, has_mojibake, repair_double_utf8
from ..operators.dedup import canonical_keys, repoint
from ..operators.standardize import standardize_values
from ..session import materialize, new_work_dir
from ..sources.tables import read_table, read_tables
from ..spec import TableSpec
from .load import load_tables
from .relations import CUSTOMER_MATCH, ORDER_MATCH

# Tables whose rows are sometimes delivered again, equal in every column.
REDELIVERED = ("detalle_pedido", "pago")


def clean_texts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Repair and clean every text column; blanks become null, or '' where the column needs a value."""
    cleaned = {}
    for c in spec.columns:
        if isinstance(c.dtype, T.StringType) and c.name in df.columns:
            text = clean_text(F.when(has_mojibake(c.name), repair_double_utf8(c.name)).otherwise(F.col(c.name)))
            cleaned[c.name] = text if c.nullable else F.when(F.col(c.name).isNotNull(), F.coalesce(text, F.lit("")))
    return df.withColumns(cleaned)


def _survivors(df: DataFrame, key: str, mapping: DataFrame) -> DataFrame:
    return df.join(mapping.where(F.col(key) == F.col("id_canonico")).select(key), key, "left_semi")


def clean_tables(tables: dict[str, DataFrame], aliases: DataFrame) -> dict[str, DataFrame]:
    """The eight tables with every fact once and in one spelling.

    Customers are merged first, on cleaned values, and their orders and payments follow.  Orders are merged after that, so
    an order repeated for a repeated customer is found too; its lines follow.
    """
    out = {name: df.dropDuplicates() if name in REDELIVERED else df for name, df in tables.items()}
    out = {name: clean_texts(df, retail.BY_NAME[name]) for name, df in out.items()}
    out["pedido"] = out["pedido"].withColumn("estado", canonical("estado", retail.ORDER_STATUSES))
    out["pago"] = out["pago"].withColumn("forma_pago", canonical("forma_pago", retail.PAYMENT_METHODS))
    out["cliente"] = standardize_values(out["cliente"], "pais", aliases).drop("mapeado").select(*tables["cliente"].columns)
    customers = materialize(canonical_keys(out["cliente"], "id_cliente", CUSTOMER_MATCH))
    out["cliente"] = _survivors(out["cliente"], "id_cliente", customers)
    out["pedido"] = repoint(out["pedido"], "id_cliente", customers, "id_cliente")
    out["pago"] = repoint(out["pago"], "id_cliente", customers, "id_cliente")
    orders = materialize(canonical_keys(out["pedido"], "id_pedido", ORDER_MATCH))
    out["pedido"] = _survivors(out["pedido"], "id_pedido", orders)
    out["detalle_pedido"] = repoint(out["detalle_pedido"], "id_pedido", orders, "id_pedido")
    return out


def load_clean_database(spark: SparkSession, tables: dict[str, DataFrame], aliases: DataFrame,
                        database: str = "vivero_limpio") -> DataFrame:
    """Load the cleaned tables with quarantine: tabla, leidas, retiradas (copies and merged rows), aceptadas, rechazadas.

    The cleaned tables are written once before their rules are checked, since the checks read them several times.
    """
    folder = new_work_dir(spark, "tallo-clean-tables")
    for name, df in clean_tables(tables, aliases).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    report = load_tables(spark, read_tables(spark, folder, tables), database)
    read = spark.createDataFrame([(n, df.count()) for n, df in tables.items()], "tabla string, leidas long")
    return report.join(read, "tabla").select(
        "tabla", "leidas", (F.col("leidas") - F.col("aceptadas") - F.col("rechazadas")).alias("retiradas"), "aceptadas",
        "rechazadas")


def load_clean_database_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the tables of a folder."""
    return load_clean_database(spark, read_tables(spark, data_dir, retail.TABLE_NAMES), read_table(spark, data_dir, "alias_pais"))
