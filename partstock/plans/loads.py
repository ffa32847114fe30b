"""Load queries: the four typed tables, their rejects and the load audit.

Each function takes a Spark session and the folder holding the sheet
extracts and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partstock.operators import loading as L
from partstock.plans import sqltext as Q
from partstock.sources import sheets as S

SHEET_OF = {"products": S.PRODUCT_SHEET, "shipments": S.SHIPMENT_SHEET, "orders": S.ORDER_SHEET, "installers": S.INSTALLER_SHEET}
TABLES = tuple(SHEET_OF)


def units_for(spark: SparkSession, tables_dir: str, table: str, with_ids: bool = True) -> DataFrame:
    """Load units of one table: every unit entering the load, with its reason.
    Order lines are only numbered ``with_ids``."""
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}; expected one of {TABLES}")
    return units_of(S.read_sheet(spark, tables_dir, SHEET_OF[table]), table, with_ids)


def units_of(sheet: DataFrame, table: str, with_ids: bool = True) -> DataFrame:
    """Load units of one table from its sheet's rows."""
    if table == "orders":
        return L.order_units(sheet, with_ids=with_ids)
    return {"products": L.product_units, "shipments": L.shipment_units, "installers": L.installer_units}[table](sheet)


TABLE_COLUMNS = {
    "products": L.PRODUCT_COLUMNS,
    "shipments": L.SHIPMENT_COLUMNS,
    "orders": L.ORDER_COLUMNS,
    "installers": L.INSTALLER_COLUMNS,
}


def table_from_units(units: DataFrame, table: str) -> DataFrame:
    return L.accepted(units, TABLE_COLUMNS[table])


def product_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product master keyed by cleaned part number; first accepted row per part wins."""
    return table_from_units(units_for(spark, tables_dir, "products"), "products")


def shipment_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factory shipments merged per part and arrival day, keyed by ``shipment_key``."""
    return table_from_units(units_for(spark, tables_dir, "shipments"), "shipments")


def order_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer order lines with dense ids in source order."""
    return table_from_units(units_for(spark, tables_dir, "orders"), "orders")


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted order lines without ids, for analyses that never use them.

    The same rows as :func:`order_load`; ``order_line_id`` is NULL, which
    spares the numbering's shuffle.
    """
    units = L.order_units(S.read_orders(spark, tables_dir), with_ids=False)
    return table_from_units(units, "orders")


def installer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installers keyed by cleaned name; first accepted row per name wins."""
    return table_from_units(units_for(spark, tables_dir, "installers"), "installers")


def load_rejects(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Every unit the loads set aside, with the reason: the quarantine table."""
    out = None
    for t in tables:
        r = L.rejects(units_for(spark, tables_dir, t, with_ids=False), t)
        out = r if out is None else out.unionByName(r)
    return out


def load_audit(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Accepted and rejected counts per table and in total."""
    return L.audit({t: units_for(spark, tables_dir, t, with_ids=False) for t in tables})


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, raw extracts registered as views under their names).

_P_COLS = list(S.PRODUCT_SHEET.columns)
_O_COLS = list(S.ORDER_SHEET.columns)
_I_COLS = list(S.INSTALLER_SHEET.columns)
_S_COLS = list(S.SHIPMENT_SHEET.columns)


def product_units_sql(decimals: dict[str, str] | None = None) -> str:
    """SQL of the product master's units; ``decimals`` gives number columns a decimal type."""
    typed = {c: Q.decimal("r." + c, decimals[c]) if c in (decimals or {}) else Q.integer("r." + c) for c in L.PRODUCT_INT_COLUMNS}
    wrong = " OR ".join(f"({c} IS NOT NULL AND {typed[c].replace('r.' + c, c)} IS NULL)" for c in typed)
    return f"""
WITH c AS (
  SELECT DISTINCT _src_file, _src_row, {", ".join(f"{Q.clean(c)} AS {c}" for c in _P_COLS)}
  FROM product_sheet),
r AS (
  SELECT *, CASE WHEN part_no IS NULL THEN 'null_key'
                 WHEN {Q.too_long(_P_COLS)} THEN 'too_long'
                 WHEN {wrong} THEN 'bad_type' END AS pre
  FROM c),
w AS (
  SELECT _src_file, _src_row, row_number() OVER (PARTITION BY part_no ORDER BY _src_file, _src_row) AS rn
  FROM r WHERE pre IS NULL),
raw AS (
  SELECT _src_file, _src_row, row_number() OVER (PARTITION BY _src_file, _src_row) AS copy FROM product_sheet)
SELECT {", ".join(f"{typed[c]} AS {c}" if c in typed else f"r.{c}" for c in _P_COLS)},
       r._src_file, r._src_row,
       CASE WHEN r.pre IS NOT NULL THEN r.pre WHEN w.rn = 1 AND raw.copy = 1 THEN NULL ELSE 'duplicate_key' END AS reason
FROM raw JOIN r USING (_src_file, _src_row) LEFT JOIN w USING (_src_file, _src_row)
"""


_PRODUCT_UNITS_SQL = product_units_sql()

PRODUCT_LOAD_SQL = f"""
SELECT {", ".join(L.PRODUCT_COLUMNS)} FROM ({_PRODUCT_UNITS_SQL}) u WHERE reason IS NULL
"""

_INSTALLER_UNITS_SQL = f"""
WITH c AS (
  SELECT DISTINCT _src_file, _src_row, {", ".join(f"{Q.clean(c)} AS {c}" for c in _I_COLS)}
  FROM installer_sheet),
r AS (
  SELECT *, CASE WHEN installer IS NULL THEN 'null_key' WHEN {Q.too_long(_I_COLS)} THEN 'too_long' END AS pre
  FROM c),
w AS (
  SELECT _src_file, _src_row, row_number() OVER (PARTITION BY installer ORDER BY _src_file, _src_row) AS rn
  FROM r WHERE pre IS NULL),
raw AS (
  SELECT _src_file, _src_row, row_number() OVER (PARTITION BY _src_file, _src_row) AS copy FROM installer_sheet)
SELECT r.installer, r.customer_code, r._src_file, r._src_row,
       CASE WHEN r.pre IS NOT NULL THEN r.pre WHEN w.rn = 1 AND raw.copy = 1 THEN NULL ELSE 'duplicate_key' END AS reason
FROM raw JOIN r USING (_src_file, _src_row) LEFT JOIN w USING (_src_file, _src_row)
"""

INSTALLER_LOAD_SQL = f"""
SELECT {", ".join(L.INSTALLER_COLUMNS)} FROM ({_INSTALLER_UNITS_SQL}) u WHERE reason IS NULL
"""

_ORDER_UNITS_SQL = f"""
WITH c AS (
  SELECT _src_file, _src_row, {", ".join(f"{Q.clean(c)} AS {c}" for c in _O_COLS)}
  FROM order_sheet),
r AS (
  SELECT *, CASE WHEN {Q.too_long(_O_COLS)} THEN 'too_long'
                 WHEN {" OR ".join([Q.bad_date(c) for c in L.ORDER_DATE_COLUMNS] + [Q.bad_int("qty")])} THEN 'bad_type'
            END AS reason
  FROM c)
SELECT CASE WHEN reason IS NULL THEN row_number() OVER (PARTITION BY reason IS NULL ORDER BY _src_file, _src_row) END
         AS order_line_id,
       _src_file, _src_row,
       {", ".join(Q.date(c) + " AS " + c if c in L.ORDER_DATE_COLUMNS else (Q.integer(c) + " AS qty" if c == "qty" else c) for c in _O_COLS)},
       reason
FROM r
"""

ORDER_LOAD_SQL = f"""
SELECT {", ".join(L.ORDER_COLUMNS)} FROM ({_ORDER_UNITS_SQL}) u WHERE reason IS NULL
"""

SHIPMENT_TYPED_SQL = f"""
SELECT _src_file, _src_row,
       {", ".join(Q.date(Q.clean(c)) + " AS " + c if c in L.SHIPMENT_DATE_COLUMNS else Q.clean(c) + " AS " + c for c in _S_COLS)}
FROM shipment_sheet
"""

_SHIPMENT_UNITS_SQL = f"""
WITH t AS ({SHIPMENT_TYPED_SQL}),
r AS (
  SELECT * REPLACE (coalesce(eta_year, strftime(eta, '%Y')) AS eta_year),
         {Q.quantity("qty")} AS q
  FROM t),
g AS (
  SELECT part_no, eta,
         coalesce(sum(q), 0) AS qsum,
         arg_min(_src_file, struct_pack(f := _src_file, r := _src_row)) AS _src_file,
         min(struct_pack(f := _src_file, r := _src_row)).r AS _src_row,
         {", ".join(f"first({c} ORDER BY _src_file, _src_row) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in L.SHIPMENT_COLUMNS if c not in ("shipment_key", "part_no", "eta", "qty"))}
  FROM r GROUP BY part_no, eta)
SELECT coalesce(part_no, 'nan') || coalesce(strftime(eta, '%Y-%m-%d'), 'NaT') AS shipment_key,
       po_date, item, po_no, part_no, CAST(trunc(qsum) AS INTEGER) AS qty, ex_factory_date, etd, eta, original_eta,
       ship_method, eta_year, status, _src_file, _src_row,
       CASE WHEN {Q.too_long(list(L.SHIPMENT_TEXT_COLUMNS))} OR length(coalesce(part_no, 'nan') || coalesce(strftime(eta, '%Y-%m-%d'), 'NaT')) > 255
            THEN 'too_long' END AS reason
FROM g
"""

SHIPMENT_LOAD_SQL = f"""
SELECT {", ".join(L.SHIPMENT_COLUMNS)} FROM ({_SHIPMENT_UNITS_SQL}) u WHERE reason IS NULL
"""

LOAD_REJECTS_SQL = f"""
SELECT 'products' AS source_table, _src_file, _src_row, reason FROM ({_PRODUCT_UNITS_SQL}) p WHERE reason IS NOT NULL
UNION ALL
SELECT 'shipments', _src_file, _src_row, reason FROM ({_SHIPMENT_UNITS_SQL}) s WHERE reason IS NOT NULL
UNION ALL
SELECT 'orders', _src_file, _src_row, reason FROM ({_ORDER_UNITS_SQL}) o WHERE reason IS NOT NULL
UNION ALL
SELECT 'installers', _src_file, _src_row, reason FROM ({_INSTALLER_UNITS_SQL}) i WHERE reason IS NOT NULL
"""

LOAD_AUDIT_SQL = f"""
WITH u AS (
  SELECT 'products' AS source_table, reason FROM ({_PRODUCT_UNITS_SQL}) p
  UNION ALL SELECT 'shipments', reason FROM ({_SHIPMENT_UNITS_SQL}) s
  UNION ALL SELECT 'orders', reason FROM ({_ORDER_UNITS_SQL}) o
  UNION ALL SELECT 'installers', reason FROM ({_INSTALLER_UNITS_SQL}) i)
SELECT coalesce(source_table, 'total') AS source_table,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected
FROM u GROUP BY ROLLUP (source_table)
"""
