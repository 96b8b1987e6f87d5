"""DuckDB SQL stating what each table load accepts and rejects, derived from the specs.

Used to test the Spark loads: the same rules (required values, lengths after
removing trailing spaces, first row of a repeated key wins, references to
accepted parents only, boss chains through smaller accepted ids) written as
plain SQL over the raw tables.
"""

from __future__ import annotations

from .. import retail
from ..spec import TableSpec


def _errors_expr(spec: TableSpec) -> str:
    items = [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in spec.required]
    items += [f"CASE WHEN length(rtrim({c})) > {n} THEN 'length:{c}' END" for c, n in spec.limits.items()]
    items.append(f"CASE WHEN _rn > 1 AND {spec.key} IS NOT NULL THEN 'pk:{spec.key}' END")
    for fk in spec.parent_keys:
        items.append(f"CASE WHEN {fk.column} IS NOT NULL AND {fk.column} NOT IN "
                     f"(SELECT id FROM {fk.parent}_ok) THEN 'fk:{fk.column}' END")
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


def _table_ctes(spec: TableSpec) -> str:
    others = ", ".join(c for c in spec.column_names if c != spec.key)
    n = spec.name
    base = (f"{n}_r AS (SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY {others}) AS _rn FROM {n}),\n"
            f"{n}_e AS (SELECT *, {_errors_expr(spec)} AS _errs FROM {n}_r)")
    ref = spec.self_reference
    if ref is None:
        return base + f",\n{n}_v AS (SELECT * FROM {n}_e),\n{n}_ok AS (SELECT {spec.key} AS id FROM {n}_v WHERE len(_errs) = 0)"
    k, p = spec.key, ref.column
    return base + f""",
{n}_acc AS (
  SELECT {k} AS id FROM {n}_e WHERE len(_errs) = 0 AND ({p} IS NULL OR {p} = {k})
  UNION
  SELECT e.{k} FROM {n}_e e JOIN {n}_acc a ON e.{p} = a.id WHERE len(e._errs) = 0 AND e.{p} < e.{k}),
{n}_v AS (SELECT * EXCLUDE (_errs), list_concat(_errs, CASE WHEN {p} IS NOT NULL AND {p} <> {k}
            AND NOT ({p} < {k} AND {p} IN (SELECT id FROM {n}_acc)) THEN ['fk:{p}'] ELSE [] END) AS _errs FROM {n}_e),
{n}_ok AS (SELECT {k} AS id FROM {n}_v WHERE len(_errs) = 0)"""


def _ancestors(name: str) -> list[str]:
    out, todo = [], [name]
    while todo:
        n = todo.pop()
        if n not in out:
            out.append(n)
            todo.extend(fk.parent for fk in retail.BY_NAME[n].parent_keys)
    return [t.name for t in retail.TABLES if t.name in out]


def _with(names: list[str]) -> str:
    return "WITH RECURSIVE " + ",\n".join(_table_ctes(retail.BY_NAME[n]) for n in names) + "\n"


def rejected_rows_sql(table: str) -> str:
    spec = retail.BY_NAME[table]
    return _with(_ancestors(table)) + (
        f"SELECT {spec.key}, array_to_string(list_sort(list_distinct(_errs)), ',') AS reasons "
        f"FROM {table}_v WHERE len(_errs) > 0")


LOAD_OFICINA_SQL = rejected_rows_sql("oficina")
LOAD_EMPLEADO_SQL = rejected_rows_sql("empleado")
LOAD_CATEGORIA_PRODUCTO_SQL = rejected_rows_sql("categoria_producto")
LOAD_CLIENTE_SQL = rejected_rows_sql("cliente")
LOAD_PRODUCTO_SQL = rejected_rows_sql("producto")
LOAD_PEDIDO_SQL = rejected_rows_sql("pedido")
LOAD_DETALLE_PEDIDO_SQL = rejected_rows_sql("detalle_pedido")
LOAD_PAGO_SQL = rejected_rows_sql("pago")

LOAD_DATABASE_SQL = _with(list(retail.TABLE_NAMES)) + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS tabla, count(*) FILTER (WHERE len(_errs) = 0) AS aceptadas, "
    f"count(*) FILTER (WHERE len(_errs) > 0) AS rechazadas FROM {n}_v" for n in retail.TABLE_NAMES)


def accepted_rows_sql(table: str) -> str:
    spec = retail.BY_NAME[table]
    return _with(_ancestors(table)) + f"SELECT {', '.join(spec.column_names)} FROM {table}_v WHERE len(_errs) = 0"


LOADED_ORDER_LINES_SQL = accepted_rows_sql("detalle_pedido")

QUARANTINE_SUMMARY_SQL = _with(list(retail.TABLE_NAMES)) + "SELECT tabla, regla, count(*) AS filas FROM (\n" + \
    "\nUNION ALL\n".join(f"SELECT '{n}' AS tabla, unnest(list_distinct(_errs)) AS regla FROM {n}_v"
                         for n in retail.TABLE_NAMES) + "\n) GROUP BY 1, 2"
