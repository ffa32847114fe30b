"""Business analyses over the loaded tables.

Shipment slips and transit times, order lead times and price checks,
demand per installer, quotation totals and the rule-table checks that
explain what the inventory projection leaves out.  Wherever a hot key can
hold a large share of the rows (one part number holds about a tenth of all
order lines), the rows are aggregated before any join, so joins see one
row per key and never a skewed partition of raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partstock.functions import parse
from partstock.functions.calendar import is_firm, ship_day
from partstock.operators import loading as L
from partstock.plans import loads
from partstock.plans import sqltext as Q
from partstock.plans.loads import installer_load, order_lines, order_load, product_load, shipment_load
from partstock.sources import sheets as S

# Relative standard deviation asked of the distinct-count sketch.
SITES_LOG_SIZE = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _both_dated(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())


def shipment_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged shipments arriving later than originally planned, with the slip."""
    s = _both_dated(shipment_load(spark, tables_dir), "eta", "original_eta")
    return s.filter(F.col("eta") > F.col("original_eta")).select(
        "shipment_key", "part_no", "original_eta", "eta",
        F.datediff("eta", "original_eta").alias("delay_days"),
    )


def delay_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival slip statistics per shipping method."""
    s = _both_dated(shipment_load(spark, tables_dir), "eta", "original_eta")
    slip = F.datediff("eta", "original_eta")
    return s.groupBy("ship_method").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(slip > 0).cast("long").alias("late"),
        F.avg(slip).cast("double").alias("avg_delay_days"),
        F.max(slip).cast("int").alias("max_delay_days"),
    )


def installer_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firm ordered quantity per installer and ship month.

    Lines are summed per (customer code, month) before the join, so a code
    carried by a third of all lines joins as one row per month.
    """
    o = order_lines(spark, tables_dir).filter(is_firm(F.col("status")))
    day = ship_day(F.col("actual_ship_date"), F.col("estimated_ship_date"))
    per_code = (
        o.filter(day.isNotNull())
        .groupBy("customer_code", F.trunc(day, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"))
    )
    inst = installer_load(spark, tables_dir).filter(F.col("customer_code").isNotNull()).select(
        "installer", F.col("customer_code").alias("_code")
    )
    joined = per_code.join(inst, per_code["customer_code"] == inst["_code"], "left")
    return joined.groupBy("installer", "month").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty"),
    )


def order_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from order to delivery per ordered part number."""
    o = _both_dated(order_lines(spark, tables_dir), "order_date", "delivery_date")
    days = F.datediff("delivery_date", "order_date")
    return o.groupBy("part_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def price_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose unit price differs from the product master's price."""
    o = order_load(spark, tables_dir).select(
        "order_line_id", "part_no", parse.parse_price(F.col("unit_price")).alias("order_price")
    ).filter(F.col("order_price").isNotNull())
    p = product_load(spark, tables_dir).select("part_no", F.col("unit_price").alias("master_price")).filter(
        F.col("master_price").isNotNull()
    )
    return o.join(p, "part_no").filter(F.col("order_price") != F.col("master_price")).select(
        "order_line_id", "part_no", "order_price", "master_price"
    )


def quotation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, quantity, quoted amount and first order date per quotation number."""
    o = order_lines(spark, tables_dir)
    return o.groupBy("estimate_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("total_qty"),
        F.coalesce(F.sum(parse.parse_long_digits(F.col("quote_price"))), F.lit(0)).cast("long").alias("total_quote"),
        F.min("order_date").alias("first_order_date"),
    )


def order_ship_slip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of actual from estimated ship dates per month of estimated shipment."""
    o = _both_dated(order_lines(spark, tables_dir), "actual_ship_date", "estimated_ship_date")
    slip = F.datediff("actual_ship_date", "estimated_ship_date")
    return o.groupBy(F.trunc("estimated_ship_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(slip > 0).cast("long").alias("late"),
        F.count_if(slip < 0).cast("long").alias("early"),
        F.avg(slip).cast("double").alias("avg_slip_days"),
    )


def unknown_part_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment and order quantities on part numbers missing from the product master."""
    parts = product_load(spark, tables_dir).select("part_no")

    def per_part(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy("part_no").agg(
            F.lit(source).alias("source"),
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty"),
        )

    moves = per_part(shipment_load(spark, tables_dir), "shipments").unionByName(
        per_part(order_lines(spark, tables_dir), "orders")
    )
    return moves.join(parts, "part_no", "left_anti").select("source", "part_no", "rows", "qty")


def alias_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alias rule checked against the master: does the variant, the target exist."""
    parts = product_load(spark, tables_dir).select("part_no")
    a = S.read_aliases(spark, tables_dir)
    variant = parts.select(F.col("part_no").alias("alias"), F.lit(True).alias("alias_in_master"))
    target = parts.select(F.lit(True).alias("target_in_master"), "part_no")
    return a.join(variant, "alias", "left").join(target, "part_no", "left").select(
        "alias",
        "part_no",
        F.coalesce("alias_in_master", F.lit(False)).alias("alias_in_master"),
        F.coalesce("target_in_master", F.lit(False)).alias("target_in_master"),
    )


def exclusion_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each excluded part number checked against the master and the alias rules."""
    parts = product_load(spark, tables_dir).select("part_no", F.lit(True).alias("in_master"))
    a = S.read_aliases(spark, tables_dir)
    aliases = a.select(F.col("alias").alias("part_no"), F.lit(True).alias("is_alias"))
    targets = a.select("part_no").distinct().withColumn("is_target", F.lit(True))
    e = S.read_excluded(spark, tables_dir)
    return e.join(parts, "part_no", "left").join(aliases, "part_no", "left").join(targets, "part_no", "left").select(
        "part_no",
        F.coalesce("in_master", F.lit(False)).alias("in_master"),
        F.coalesce("is_alias", F.lit(False)).alias("is_alias"),
        F.coalesce("is_target", F.lit(False)).alias("is_target"),
    )


def duplicate_shipment_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted merged shipments built from two or more sheet lines.

    Rows are first aggregated per (part, day, purchase order), then merged
    per (part, day): the distinct purchase orders are the non-NULL keys of
    the first level, and every merged value is exactly that of the load.
    """
    rows = L.shipment_rows(S.read_shipments(spark, tables_dir))
    per_po = L.shipment_partials(rows, ["part_no", "eta", "po_no"])
    merged = L.merge_partials(per_po, ["part_no", "eta"], [F.count("po_no").alias("distinct_po")])
    units = L.finish_shipments(merged)
    return units.filter(F.col(L.REASON).isNull() & (F.col("source_rows") >= 2)).select(
        "shipment_key", F.col("source_rows").cast("long").alias("source_rows"),
        F.col("distinct_po").cast("long").alias("distinct_po"), "qty",
    )


def unmatched_customer_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer codes on order lines that match no installer."""
    o = order_lines(spark, tables_dir).filter(F.col("customer_code").isNotNull())
    per_code = o.groupBy("customer_code").agg(F.count(F.lit(1)).alias("lines"))
    codes = installer_load(spark, tables_dir).select("customer_code").filter(F.col("customer_code").isNotNull())
    return per_code.join(codes, "customer_code", "left_anti")


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines and quantity per status, marking which statuses are firm demand."""
    o = order_lines(spark, tables_dir)
    return o.groupBy("status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty"),
    ).withColumn("firm", is_firm(F.col("status")))


def order_key_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy keying: first line per (quotation number, part number) as a column pair."""
    o = order_lines(spark, tables_dir).filter(F.col("estimate_no").isNotNull() & F.col("part_no").isNotNull())
    first = o.groupBy("estimate_no", "part_no").agg(F.min(F.struct("_src_file", "_src_row", "qty")).alias("f"))
    return first.select(
        "estimate_no", "part_no", F.col("f._src_file").alias("_src_file"), F.col("f._src_row").alias("_src_row"),
        F.col("f.qty").alias("qty"),
    )


def approx_distinct_sites_per_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct delivery sites per ordered part (HyperLogLog sketch)."""
    o = order_lines(spark, tables_dir).filter(F.col("part_no").isNotNull())
    return o.groupBy("part_no").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("site_name", SITES_LOG_SIZE)), F.lit(0)).cast("double").alias("sites")
    )


def approx_transit_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile transit days per shipping method."""
    s = _both_dated(shipment_load(spark, tables_dir), "etd", "eta")
    transit = F.datediff("eta", "etd")
    q = F.percentile_approx(transit, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return s.groupBy("ship_method").agg(F.count(F.lit(1)).alias("shipments"), q.alias("q")).select(
        "ship_method",
        "shipments",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SHIP = f"({loads.SHIPMENT_LOAD_SQL})"
_ORD = f"({loads.ORDER_LOAD_SQL})"
_PROD = f"({loads.PRODUCT_LOAD_SQL})"
_INST = f"({loads.INSTALLER_LOAD_SQL})"

SHIPMENT_DELAYS_SQL = f"""
SELECT shipment_key, part_no, original_eta, eta, CAST(eta - original_eta AS INTEGER) AS delay_days
FROM {_SHIP} s WHERE eta IS NOT NULL AND original_eta IS NOT NULL AND eta > original_eta
"""

DELAY_BY_METHOD_SQL = f"""
SELECT ship_method, count(*) AS shipments, count(*) FILTER (WHERE eta > original_eta) AS late,
       avg(eta - original_eta) AS avg_delay_days, CAST(max(eta - original_eta) AS INTEGER) AS max_delay_days
FROM {_SHIP} s WHERE eta IS NOT NULL AND original_eta IS NOT NULL GROUP BY ship_method
"""

INSTALLER_DEMAND_SQL = f"""
WITH o AS (SELECT *, coalesce(actual_ship_date, estimated_ship_date) AS d FROM {_ORD} x
           WHERE {Q.firm("status")} AND coalesce(actual_ship_date, estimated_ship_date) IS NOT NULL),
i AS (SELECT installer, customer_code FROM {_INST} y WHERE customer_code IS NOT NULL)
SELECT i.installer, CAST(date_trunc('month', o.d) AS DATE) AS month, count(*) AS lines,
       CAST(coalesce(sum(o.qty), 0) AS BIGINT) AS qty
FROM o LEFT JOIN i ON o.customer_code = i.customer_code GROUP BY ALL
"""

ORDER_LEAD_TIMES_SQL = f"""
SELECT part_no, count(*) AS lines, avg(delivery_date - order_date) AS avg_days,
       CAST(max(delivery_date - order_date) AS INTEGER) AS max_days
FROM {_ORD} o WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL GROUP BY part_no
"""

PRICE_MISMATCH_SQL = f"""
WITH o AS (SELECT order_line_id, part_no,
                  CAST({Q.integer("replace(regexp_replace(unit_price, '^¥', ''), ',', '')")} AS BIGINT) AS order_price
           FROM {_ORD} x)
SELECT o.order_line_id, o.part_no, o.order_price, p.unit_price AS master_price
FROM o JOIN {_PROD} p USING (part_no)
WHERE o.order_price IS NOT NULL AND p.unit_price IS NOT NULL AND o.order_price <> p.unit_price
"""

QUOTATION_TOTALS_SQL = f"""
SELECT estimate_no, count(*) AS lines, CAST(coalesce(sum(qty), 0) AS BIGINT) AS total_qty,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(quote_price, '[0-9]+') THEN try_cast(quote_price AS BIGINT) END), 0)
            AS BIGINT) AS total_quote,
       min(order_date) AS first_order_date
FROM {_ORD} o GROUP BY estimate_no
"""

ORDER_SHIP_SLIP_SQL = f"""
SELECT CAST(date_trunc('month', estimated_ship_date) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE actual_ship_date > estimated_ship_date) AS late,
       count(*) FILTER (WHERE actual_ship_date < estimated_ship_date) AS early,
       avg(actual_ship_date - estimated_ship_date) AS avg_slip_days
FROM {_ORD} o WHERE actual_ship_date IS NOT NULL AND estimated_ship_date IS NOT NULL GROUP BY ALL
"""

UNKNOWN_PART_MOVEMENTS_SQL = f"""
WITH m AS (SELECT 'shipments' AS source, part_no, qty FROM {_SHIP} s
           UNION ALL SELECT 'orders', part_no, qty FROM {_ORD} o)
SELECT source, part_no, count(*) AS rows, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty
FROM m WHERE part_no IS NULL OR part_no NOT IN (SELECT part_no FROM {_PROD} p)
GROUP BY ALL
"""

ALIAS_COVERAGE_SQL = f"""
SELECT a.alias, a.part_no,
       a.alias IN (SELECT part_no FROM {_PROD} p) AS alias_in_master,
       a.part_no IN (SELECT part_no FROM {_PROD} q) AS target_in_master
FROM part_aliases a
"""

EXCLUSION_COVERAGE_SQL = f"""
SELECT e.part_no,
       e.part_no IN (SELECT part_no FROM {_PROD} p) AS in_master,
       e.part_no IN (SELECT alias FROM part_aliases) AS is_alias,
       e.part_no IN (SELECT part_no FROM part_aliases) AS is_target
FROM excluded_parts e
"""

DUPLICATE_SHIPMENT_GROUPS_SQL = f"""
WITH t AS ({loads.SHIPMENT_TYPED_SQL}),
g AS (SELECT part_no, eta, count(*) AS source_rows, count(DISTINCT po_no) AS distinct_po FROM t GROUP BY ALL)
SELECT s.shipment_key, g.source_rows, g.distinct_po, s.qty
FROM {_SHIP} s JOIN g ON s.part_no IS NOT DISTINCT FROM g.part_no AND s.eta IS NOT DISTINCT FROM g.eta
WHERE g.source_rows >= 2
"""

UNMATCHED_CUSTOMER_CODES_SQL = f"""
SELECT customer_code, count(*) AS lines FROM {_ORD} o
WHERE customer_code IS NOT NULL
  AND customer_code NOT IN (SELECT customer_code FROM {_INST} i WHERE customer_code IS NOT NULL)
GROUP BY customer_code
"""

STATUS_SUMMARY_SQL = f"""
SELECT status, count(*) AS lines, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty, {Q.firm("status")} AS firm
FROM {_ORD} o GROUP BY status
"""

ORDER_KEY_DEDUPE_SQL = f"""
SELECT estimate_no, part_no, _src_file, _src_row, qty FROM (
  SELECT *, row_number() OVER (PARTITION BY estimate_no, part_no ORDER BY _src_file, _src_row) AS rn
  FROM {_ORD} o WHERE estimate_no IS NOT NULL AND part_no IS NOT NULL) x
WHERE rn = 1
"""
