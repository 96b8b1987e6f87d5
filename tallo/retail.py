"""The order-entry schema of a garden-supplies seller: eight related tables.

Columns are listed in declared order.  The first column of every table is a
64-bit identity and primary key.  Money is ``decimal(15,2)``, bounded text
carries its character limit, and ``nullable=False`` marks required columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

from .spec import ColumnSpec as C
from .spec import ForeignKey, TableSpec

LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
DATE = T.DateType()
STR = T.StringType()
MONEY = T.DecimalType(15, 2)


def _s(name: str, limit: int | None = None, required: bool = False) -> C:
    return C(name, STR, nullable=not required, max_length=limit)


OFICINA = TableSpec(
    "oficina",
    (
        C("id_oficina", LONG, nullable=False),
        _s("descripcion", 10, True),
        _s("ciudad", 30, True),
        _s("pais", 50, True),
        _s("region", 50),
        _s("codigo_postal", 10, True),
        _s("telefono", 20, True),
        _s("linea_direccion1", 50, True),
        _s("linea_direccion2", 50),
    ),
)

EMPLEADO = TableSpec(
    "empleado",
    (
        C("id_empleado", LONG, nullable=False),
        _s("nombre", 50, True),
        _s("apellido1", 50, True),
        _s("apellido2", 50),
        _s("extension", 10, True),
        _s("email", 100, True),
        C("id_oficina", LONG, nullable=False),
        C("id_jefe", LONG),
        _s("puesto", 50),
    ),
    (ForeignKey("id_oficina", "oficina", "id_oficina"), ForeignKey("id_jefe", "empleado", "id_empleado")),
)

CATEGORIA_PRODUCTO = TableSpec(
    "categoria_producto",
    (
        C("id_categoria", LONG, nullable=False),
        _s("desc_categoria", 50, True),
        _s("descripcion_texto"),
        _s("descripcion_html"),
        _s("imagen", 256),
    ),
)

CLIENTE = TableSpec(
    "cliente",
    (
        C("id_cliente", LONG, nullable=False),
        _s("nombre_cliente", 50, True),
        _s("nombre_contacto", 30),
        _s("apellido_contacto", 30),
        _s("telefono", 15, True),
        _s("fax", 15, True),
        _s("linea_direccion1", 50, True),
        _s("linea_direccion2", 50),
        _s("ciudad", 50, True),
        _s("region", 50),
        _s("pais", 50),
        _s("codigo_postal", 10),
        C("id_empleado_rep_ventas", LONG),
        C("limite_credito", MONEY),
    ),
    (ForeignKey("id_empleado_rep_ventas", "empleado", "id_empleado"),),
)

PEDIDO = TableSpec(
    "pedido",
    (
        C("id_pedido", LONG, nullable=False),
        C("fecha_pedido", DATE, nullable=False),
        C("fecha_esperada", DATE, nullable=False),
        C("fecha_entrega", DATE),
        _s("estado", 15, True),
        _s("comentarios"),
        C("id_cliente", LONG, nullable=False),
    ),
    (ForeignKey("id_cliente", "cliente", "id_cliente"),),
    bucket_by="id_pedido",
)

PRODUCTO = TableSpec(
    "producto",
    (
        C("id_producto", LONG, nullable=False),
        _s("codigo_producto", 15, True),
        _s("nombre", 70, True),
        C("categoria", LONG, nullable=False),
        _s("dimensiones", 25),
        _s("proveedor", 50),
        _s("descripcion"),
        C("cantidad_en_stock", SHORT, nullable=False),
        C("precio_venta", MONEY, nullable=False),
        C("precio_proveedor", MONEY),
    ),
    (ForeignKey("categoria", "categoria_producto", "id_categoria"),),
)

DETALLE_PEDIDO = TableSpec(
    "detalle_pedido",
    (
        C("id_detalle_pedido", LONG, nullable=False),
        C("id_pedido", LONG, nullable=False),
        C("id_producto", LONG, nullable=False),
        C("cantidad", INT, nullable=False),
        C("precio_unidad", MONEY, nullable=False),
        C("numero_linea", SHORT, nullable=False),
    ),
    (ForeignKey("id_pedido", "pedido", "id_pedido"), ForeignKey("id_producto", "producto", "id_producto")),
    bucket_by="id_pedido",
)

PAGO = TableSpec(
    "pago",
    (
        C("id_pago", LONG, nullable=False),
        C("id_cliente", LONG, nullable=False),
        _s("forma_pago", 40, True),
        _s("id_transaccion", 50, True),
        C("fecha_pago", DATE, nullable=False),
        C("total", MONEY, nullable=False),
    ),
    (ForeignKey("id_cliente", "cliente", "id_cliente"),),
)

# Load order: every parent before its children.
TABLES: tuple[TableSpec, ...] = (
    OFICINA,
    EMPLEADO,
    CATEGORIA_PRODUCTO,
    CLIENTE,
    PRODUCTO,
    PEDIDO,
    DETALLE_PEDIDO,
    PAGO,
)
TABLE_NAMES: tuple[str, ...] = tuple(t.name for t in TABLES)
BY_NAME: dict[str, TableSpec] = {t.name: t for t in TABLES}

# Canonical spellings of order statuses and payment methods.
ORDER_STATUSES = ("Entregado", "Pendiente", "Rechazado")
PAYMENT_METHODS = ("PayPal", "Transferencia", "Cheque")
