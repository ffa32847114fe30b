"""Data-quality reports over the raw sheet extracts.

They find what the loaders would otherwise absorb silently: spellings that
collapse into one key, rows delivered twice, late workbooks, blank cells,
conflicting master rows and installers with several codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from partstock.functions import parse
from partstock.functions.text import clean
from partstock.plans import sqltext as Q
from partstock.plans.cleaning import is_blank
from partstock.sources import sheets as S


def fullwidth_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned part numbers reached from two or more raw spellings.

    Raw values are counted first, so cleaning runs once per distinct raw
    spelling rather than once per row.
    """
    raw = (
        S.read_products(spark, tables_dir).select("part_no")
        .unionByName(S.read_shipments(spark, tables_dir).select("part_no"))
        .unionByName(S.read_orders(spark, tables_dir).select("part_no"))
        .filter(F.col("part_no").isNotNull())
    )
    spellings = raw.groupBy("part_no").agg(F.count(F.lit(1)).alias("rows"))
    cleaned = spellings.select(clean("part_no").alias("cleaned"), "rows").filter(F.col("cleaned").isNotNull())
    return (
        cleaned.groupBy(F.col("cleaned").alias("part_no"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("long").alias("rows"))
        .filter(F.col("spellings") >= 2)
    )


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of each sheet extract.

    Sheet rows equal in source position are copies of one row and rows at
    different positions differ in position, so distinct rows are distinct
    positions: a two-column aggregate instead of a whole-row one.
    """
    out = None
    for spec in S.SHEETS.values():
        df = S.read_sheet(spark, tables_dir, spec)
        per_pos = df.groupBy("_src_file", "_src_row").agg(F.count(F.lit(1)).alias("n"))
        counted = per_pos.agg(
            F.lit(spec.name).alias("source_table"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


def file_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shipment and order workbook: arrival, rows, newest row date and the lag."""
    ship = S.read_shipments(spark, tables_dir).select(
        F.lit("shipment_sheet").alias("source_table"), "_src_file", "_src_time", F.col("eta").alias("_d")
    )
    orders = S.read_orders(spark, tables_dir).select(
        F.lit("order_sheet").alias("source_table"), "_src_file", "_src_time", F.col("order_date").alias("_d")
    )
    both = ship.unionByName(orders).withColumn("_d", parse.parse_date(clean("_d")))
    per_file = both.groupBy("source_table", "_src_file").agg(
        F.min("_src_time").alias("arrival"),
        F.count(F.lit(1)).alias("rows"),
        F.max("_d").alias("latest_row_date"),
    )
    return per_file.withColumn("lag_days", F.datediff(F.to_date("arrival"), F.col("latest_row_date")))


def _rendered(field) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return c
    if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def length_profile(df: DataFrame) -> DataFrame:
    """Per column: 2 + the longest rendered value or the column name.

    NULLs, empty strings and values rendered as '0' are skipped; lengths
    count code points.  One aggregate computes every column at once.
    """
    aggs = []
    for f in df.schema.fields:
        r = _rendered(f)
        kept = F.when(r.isNotNull() & (r != "") & (r != "0"), F.length(r))
        aggs.append(F.max(kept).alias(f.name))
    maxima = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("longest"))
            for f in df.schema.fields
        ]
    )
    return maxima.select(F.explode(pairs).alias("p")).select(
        F.col("p.column_name").alias("column_name"),
        (F.greatest(F.length(F.col("p.column_name")), F.coalesce(F.col("p.longest"), F.lit(0))) + 2)
        .cast("int")
        .alias("width"),
    )


def column_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column widths of the order sheet for report layout."""
    return length_profile(S.read_orders(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order-sheet column: rows, NULL cells and blank cells that cleaning empties."""
    df = S.read_orders(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(is_blank(f.name)).alias(f"b_{f.name}"))
    counts = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"`n_{f.name}`").cast("long").alias("nulls"),
                (F.col(f"`b_{f.name}`") if isinstance(f.dataType, StringType) else F.lit(0)).cast("long").alias("blanks"),
            )
            for f in df.schema.fields
        ]
    )
    return counts.select(F.col("_rows").cast("long").alias("rows"), F.explode(pairs).alias("p")).select(
        F.col("p.column_name").alias("column_name"), "rows", F.col("p.nulls").alias("nulls"), F.col("p.blanks").alias("blanks")
    )


def installer_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned installer names seen with two or more distinct cleaned customer codes."""
    df = S.read_installers(spark, tables_dir).select(
        clean("installer").alias("installer"), clean("customer_code").alias("customer_code")
    ).filter(F.col("installer").isNotNull())
    per_code = df.groupBy("installer", "customer_code").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_code.groupBy("installer")
        .agg(F.sum("n").cast("long").alias("rows"), F.count("customer_code").cast("long").alias("codes"))
        .filter(F.col("codes") >= 2)
    )


def master_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated master part numbers whose rows disagree on price or stock.

    Distinct prices and stocks (NULL counting as a value) come from one
    two-level aggregate over (part, kind, value), so the sheet is read and
    cleaned once.
    """
    df = S.read_products(spark, tables_dir).select(
        clean("part_no").alias("part_no"),
        clean("unit_price").alias("unit_price"),
        clean("opening_stock").alias("opening_stock"),
    ).filter(F.col("part_no").isNotNull())
    kinds = df.select(
        "part_no",
        F.explode(
            F.array(
                F.struct(F.lit("price").alias("k"), F.col("unit_price").alias("v")),
                F.struct(F.lit("stock").alias("k"), F.col("opening_stock").alias("v")),
            )
        ).alias("kv"),
    ).select("part_no", F.col("kv.k").alias("k"), F.col("kv.v").alias("v"))
    per_value = kinds.groupBy("part_no", "k", "v").agg(F.count(F.lit(1)).alias("n"))
    per_part = per_value.groupBy("part_no").agg(
        F.coalesce(F.sum(F.when(F.col("k") == "price", F.col("n"))), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("k") == "price").cast("long").alias("prices"),
        F.count_if(F.col("k") == "stock").cast("long").alias("stocks"),
    )
    return per_part.filter((F.col("rows") >= 2) & ((F.col("prices") > 1) | (F.col("stocks") > 1)))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).

FULLWIDTH_COLLISIONS_SQL = f"""
WITH raw AS (SELECT part_no FROM product_sheet UNION ALL SELECT part_no FROM shipment_sheet
             UNION ALL SELECT part_no FROM order_sheet),
s AS (SELECT part_no AS spelling, count(*) AS n FROM raw WHERE part_no IS NOT NULL GROUP BY part_no),
c AS (SELECT {Q.clean("spelling")} AS part_no, n FROM s)
SELECT part_no, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS rows FROM c
WHERE part_no IS NOT NULL GROUP BY part_no HAVING count(*) >= 2
"""

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,"
    f" count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows FROM {t}"
    for t in S.SHEETS
)

FILE_ARRIVAL_LAG_SQL = f"""
WITH f AS (
  SELECT 'shipment_sheet' AS source_table, _src_file, _src_time, {Q.date(Q.clean("eta"))} AS d FROM shipment_sheet
  UNION ALL
  SELECT 'order_sheet', _src_file, _src_time, {Q.date(Q.clean("order_date"))} FROM order_sheet)
SELECT source_table, _src_file, min(_src_time) AS arrival, count(*) AS rows, max(d) AS latest_row_date,
       CAST(CAST(min(_src_time) AS DATE) - max(d) AS INTEGER) AS lag_days
FROM f GROUP BY ALL
"""


def _render_sql(c: str) -> str:
    if c == "_src_row":
        return "CAST(_src_row AS VARCHAR)"
    if c == "_src_time":
        return "strftime(_src_time, '%Y-%m-%d %H:%M:%S')"
    return c


_ORDER_ALL = ["_src_file", "_src_row", "_src_time", *S.ORDER_SHEET.columns]

COLUMN_LENGTH_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(2 + greatest({len(c)}, coalesce(max(length({_render_sql(c)}))"
    f" FILTER (WHERE {_render_sql(c)} NOT IN ('', '0')), 0)) AS INTEGER) AS width FROM order_sheet"
    for c in _ORDER_ALL
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {Q.clean(c)} IS NULL) AS blanks"
        if c not in ("_src_row", "_src_time")
        else "CAST(0 AS BIGINT) AS blanks"
    )
    + " FROM order_sheet"
    for c in _ORDER_ALL
)

INSTALLER_CODE_CONFLICTS_SQL = f"""
WITH c AS (SELECT {Q.clean("installer")} AS installer, {Q.clean("customer_code")} AS code FROM installer_sheet)
SELECT installer, count(*) AS rows, count(DISTINCT code) AS codes FROM c
WHERE installer IS NOT NULL GROUP BY installer HAVING count(DISTINCT code) >= 2
"""

MASTER_CONFLICTS_SQL = f"""
WITH c AS (SELECT {Q.clean("part_no")} AS part_no, {Q.clean("unit_price")} AS price,
                  {Q.clean("opening_stock")} AS stock FROM product_sheet)
SELECT part_no, count(*) AS rows,
       count(DISTINCT coalesce(price, chr(0) || 'null')) AS prices,
       count(DISTINCT coalesce(stock, chr(0) || 'null')) AS stocks
FROM c WHERE part_no IS NOT NULL GROUP BY part_no
HAVING count(*) >= 2 AND (count(DISTINCT coalesce(price, chr(0) || 'null')) > 1
                          OR count(DISTINCT coalesce(stock, chr(0) || 'null')) > 1)
"""
