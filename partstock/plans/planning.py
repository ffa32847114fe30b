"""Planning queries: what to buy, when open orders can be served, and what
late workbooks changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partstock.functions.calendar import as_date, horizon, in_horizon, is_firm, ship_day
from partstock.operators import inventory as inv
from partstock.operators import loading as L
from partstock.operators import reporting as rep
from partstock.plans import sqltext as Q
from partstock.plans.inventory import PART_RESOLUTION_SQL, AsOf, report_frame
from partstock.plans.loads import ORDER_LOAD_SQL, PRODUCT_LOAD_SQL, SHIPMENT_LOAD_SQL, order_lines, order_load, product_load, shipment_load
from partstock.sources import sheets as S

#: Order lines whose units are compared with supplies in one go.
STRETCH = 64


def proposals(report: DataFrame, products: DataFrame, as_of: AsOf = None) -> DataFrame:
    """A purchase for every day on which a part's balance reaches a new low below zero.

    ``report`` needs no rows for days without movements, which make no new low.
    """
    earlier = Window.partitionBy("part_no").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    low = report.select("part_no", "day", "balance", F.least(F.lit(0), F.coalesce(F.min("balance").over(earlier), F.lit(0))).alias("low"))
    needs = low.filter("balance < low").join(products.select("part_no", "lead_time"), "part_no", "left")
    order_by = F.date_sub("day", F.col("lead_time"))
    return needs.select(
        "part_no", F.col("day").alias("need_day"), (F.col("low") - F.col("balance")).cast("long").alias("qty"),
        order_by.alias("order_by"), (order_by < F.lit(as_date(as_of))).alias("overdue"))


def purchase_proposals(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """What to buy, how much and by when to order it, so that no part runs below zero."""
    return proposals(report_frame(spark, tables_dir, as_of, daily=False), product_load(spark, tables_dir), as_of)


def promises(lines: DataFrame, supply: DataFrame) -> DataFrame:
    """The first day on which a part's supply covers each open line and all before it.

    ``lines`` has part_no, ship_day, order_line_id, qty and open; ``supply`` the
    supply of each part from a ``day`` up to the day before ``until``.  Needs are summed
    by day before they are summed within it, so no task holds all lines of a part.
    """
    by_day = lines.groupBy("part_no", "ship_day").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("of_day"))
    days = Window.partitionBy("part_no").orderBy("ship_day").rowsBetween(Window.unboundedPreceding, -1)
    before = by_day.select("part_no", "ship_day", F.coalesce(F.sum("of_day").over(days), F.lit(0)).alias("before"))
    within = Window.partitionBy("part_no", "ship_day").orderBy("order_line_id").rowsBetween(Window.unboundedPreceding, 0)
    needs = lines.withColumn("within", F.coalesce(F.sum("qty").over(within), F.lit(0))).filter("open")
    needs = needs.join(before, ["part_no", "ship_day"]).withColumn("need", F.col("before") + F.col("within"))
    # A part's horizon is 181 days, so its supply travels as one short array.
    horizon = supply.groupBy("part_no").agg(F.sort_array(F.collect_list(F.struct("day", "until", "supply"))).alias("days"))
    fits = F.filter("days", lambda d: (d["until"] > F.col("ship_day")) & (d["supply"] >= F.col("need")))
    first = F.get(fits, F.lit(0))["day"]
    promised = needs.join(horizon, "part_no").withColumn("promise_day", F.when(first.isNotNull(), F.greatest(first, "ship_day")))
    return promised.select(
        "order_line_id", "part_no", "ship_day", "qty", "promise_day", F.datediff("promise_day", "ship_day").alias("days_late"))


def firm_lines(orders: DataFrame, members: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Firm order lines that ship inside the horizon, under their reported part."""
    day = ship_day(F.col("actual_ship_date"), F.col("estimated_ship_date"))
    lines = orders.filter(is_firm(F.col("status"))).withColumn("ship_day", day).filter(in_horizon(F.col("ship_day"), as_of))
    return lines.join(members, "part_no").select(
        F.col("reported_part").alias("part_no"), "ship_day", "order_line_id", "customer_code", "qty", F.col("actual_ship_date").isNull().alias("open"))


def order_promise_dates(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """For every open firm order line, the first day that stock and receipts cover it."""
    parts = rep.resolve_parts(product_load(spark, tables_dir), S.read_aliases(spark, tables_dir), S.read_excluded(spark, tables_dir))
    members = parts.filter("reported_part is not null").select("part_no", "reported_part")
    lines = firm_lines(order_load(spark, tables_dir), members, as_of)
    received = inv.receipt_rows(shipment_load(spark, tables_dir), as_of).join(members, "part_no").select(
        F.col("reported_part").alias("part_no"), "day", F.col("qty").alias("receipts"), F.lit(0).cast("long").alias("demand"))
    supply = inv.project(rep.reported_parts(parts), received, as_of, daily=False).select("part_no", "day", "until", F.col("balance").alias("supply"))
    return promises(lines, supply)


def spans(rows: DataFrame, day: str, line: str) -> DataFrame:
    """Adds the units of its part that each row holds: from ``start`` up to
    ``end``, counted by day and then by line.  Days are summed up before the rows
    within them, so no task holds all rows of a part."""
    before = Window.partitionBy("part_no").orderBy(F.asc_nulls_first(day)).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("part_no", day).agg(F.sum("qty").alias("of_day"))
    days = days.select("part_no", F.col(day).alias("_day"), F.coalesce(F.sum("of_day").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("part_no", day).orderBy(F.asc_nulls_first(line)).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("until", F.sum("qty").over(within)).withColumnRenamed("part_no", "_part")
    end = F.col("before") + F.col("until")
    return found.join(days, (F.col("_part") == F.col("part_no")) & F.col(day).eqNullSafe(F.col("_day"))).withColumns(
        {"start": end - F.col("qty"), "end": end}).drop("_part", "_day", "before", "until")


def allocations(lines: DataFrame, shipments: DataFrame, parts: DataFrame) -> DataFrame:
    """Which stock or shipment serves which order line, unit by unit.

    ``parts`` has each part's ``opening`` stock; if it is below zero, that much is owed
    before any line is served.  Lines and sources share a unit where their spans
    overlap.  Each part's units are cut into stretches of about ``STRETCH`` lines, in
    which spans are compared, so a much ordered part is spread over many tasks.
    """
    owed = parts.select("part_no", F.greatest(-F.col("opening"), F.lit(0)).alias("owed"), F.greatest("opening", F.lit(0)).alias("stock"))
    wanted = spans(lines.filter("qty >= 1").withColumn("qty", F.col("qty").cast("long")), "ship_day", "order_line_id").join(owed, "part_no").withColumns(
        {"start": F.col("start") + F.col("owed"), "end": F.col("end") + F.col("owed")}).drop("owed", "stock")
    needs = wanted.groupBy("part_no").agg(F.max("end").alias("need"), F.ceil(F.max("end") * STRETCH / F.count(F.lit(1))).alias("width"))
    none = lambda kind: F.lit(None).cast(kind)
    sent = spans(shipments.filter("qty >= 1").withColumn("qty", F.col("qty").cast("long")), "eta", "shipment_key").join(owed, "part_no").select(
        "part_no", F.lit("shipment").alias("source"), "shipment_key", "eta", (F.col("start") + F.col("stock")).alias("start"), (F.col("end") + F.col("stock")).alias("end"))
    supplied = shipments.filter("qty >= 1").groupBy("part_no").agg(F.sum("qty").alias("sent"))
    ends = owed.join(needs, "part_no").join(supplied, "part_no", "left").withColumn("sent", F.col("stock") + F.coalesce("sent", F.lit(0)))
    edge = lambda source, start, end: F.struct(F.lit(source).alias("source"), start.cast("long").alias("start"), end.cast("long").alias("end"))
    others = ends.select("part_no", F.inline(F.array(edge("stock", F.lit(0), F.col("stock")), edge("none", F.col("sent"), F.col("need")))))
    sources = sent.unionByName(others.select("part_no", "source", none("string").alias("shipment_key"), none("date").alias("eta"), "start", "end"))
    stretch = lambda x: F.floor(x / F.col("width"))
    cut = lambda df: df.join(needs, "part_no").withColumn("end", F.least("end", "need")).filter("start < end").withColumn(
        "stretch", F.explode(F.sequence(stretch(F.col("start")), stretch(F.col("end") - 1))))
    own = cut(wanted).select("part_no", "stretch", "order_line_id", "customer_code", "ship_day", F.col("start").alias("a"), F.col("end").alias("b"))
    shared = own.join(cut(sources), ["part_no", "stretch"]).withColumns({"a": F.greatest("a", "start"), "b": F.least("b", "end")})
    # Spans that meet in several stretches count in the first.
    late = F.when(F.col("source") == "stock", 0).when(F.col("source") == "shipment", F.greatest(F.datediff("eta", "ship_day"), F.lit(0)))
    return shared.filter((F.col("a") < F.col("b")) & (stretch(F.col("a")) == F.col("stretch"))).select(
        "order_line_id", "part_no", "customer_code", "ship_day", "source", "shipment_key", "eta", (F.col("b") - F.col("a")).alias("qty"), late.alias("days_late"))


def supply_allocation(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Which stock or inbound shipment serves which firm order line, and how late."""
    parts = rep.resolve_parts(product_load(spark, tables_dir), S.read_aliases(spark, tables_dir), S.read_excluded(spark, tables_dir))
    members = parts.filter("reported_part is not null").select("part_no", "reported_part")
    shipments = shipment_load(spark, tables_dir).filter(in_horizon(F.col("eta"), as_of)).join(members, "part_no").select(
        F.col("reported_part").alias("part_no"), "shipment_key", "eta", "qty")
    return allocations(firm_lines(order_load(spark, tables_dir), members, as_of), shipments, rep.reported_parts(parts))


def outlook_changes(
    spark: SparkSession, tables_dir: str, known_at: dt.datetime | str = "2025-06-16 00:00:00", as_of: AsOf = None
) -> DataFrame:
    """Parts whose receipts or demand changed through workbooks that arrived after ``known_at``."""
    products = product_load(spark, tables_dir)
    known = F.col("_src_time") <= F.lit(known_at).cast("timestamp_ntz")
    shipments = L.accepted(L.shipment_units(S.read_shipments(spark, tables_dir).filter(known)), L.SHIPMENT_COLUMNS)
    orders = L.accepted(L.order_units(S.read_orders(spark, tables_dir).filter(known), with_ids=False), L.ORDER_COLUMNS)
    sides = [
        inv.projection(products, shipments, orders, as_of, daily=False).withColumn("side", F.lit("before")),
        inv.projection(products, shipment_load(spark, tables_dir), order_lines(spark, tables_dir), as_of, daily=False).withColumn("side", F.lit("after")),
    ]
    of = lambda side, c: F.when(F.col("side") == side, F.col(c))
    # A side without a row for a day had no movements on it.
    total = lambda side, c: F.coalesce(F.sum(of(side, c)), F.lit(0))
    moved = lambda c: total("before", c) != total("after", c)
    days = sides[0].unionByName(sides[1]).groupBy("part_no", "day").agg(
        (moved("receipts") | moved("demand")).alias("changed"),
        *[F.sum(of(s, c)).alias(f"{c}_{s}") for c in ("receipts", "demand", "balance") for s in ("before", "after")])
    return days.groupBy("part_no").agg(
        F.min(F.when(F.col("changed"), F.col("day"))).alias("first_changed_day"),
        *[F.sum(f"{c}_{s}").alias(f"{c}_{s}") for c in ("receipts", "demand") for s in ("before", "after")],
        *[F.min(f"balance_{s}").alias(f"lowest_{s}") for s in ("before", "after")]).filter("first_changed_day is not null")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default horizon.

_H = "BETWEEN DATE '{}' AND DATE '{}'".format(*horizon(None))

SUPPLY_ALLOCATION_SQL = f"""
WITH res AS ({PART_RESOLUTION_SQL}),
opening AS (SELECT res.reported_part AS part_no, sum(coalesce(p.opening_stock, 0)) AS opening
            FROM res JOIN ({PRODUCT_LOAD_SQL}) p USING (part_no) WHERE res.reported_part IS NOT NULL GROUP BY ALL),
lines AS (SELECT res.reported_part AS part_no, o.order_line_id, o.customer_code, o.qty,
                 coalesce(o.actual_ship_date, o.estimated_ship_date) AS ship_day
          FROM ({ORDER_LOAD_SQL}) o JOIN res USING (part_no)
          WHERE res.reported_part IS NOT NULL AND {Q.firm("o.status")} AND o.qty >= 1
            AND coalesce(o.actual_ship_date, o.estimated_ship_date) {_H}),
wanted AS (SELECT l.*, greatest(-opening, 0) + sum(qty) OVER (PARTITION BY part_no ORDER BY ship_day, order_line_id) AS b
           FROM lines l JOIN opening USING (part_no)),
sent AS (SELECT res.reported_part AS part_no, s.shipment_key, s.eta, s.qty
         FROM ({SHIPMENT_LOAD_SQL}) s JOIN res USING (part_no)
         WHERE res.reported_part IS NOT NULL AND s.eta {_H} AND s.qty >= 1),
sources AS (
  SELECT part_no, 'shipment' AS source, shipment_key, eta,
         greatest(opening, 0) + sum(qty) OVER (PARTITION BY part_no ORDER BY eta, shipment_key) - qty AS a,
         greatest(opening, 0) + sum(qty) OVER (PARTITION BY part_no ORDER BY eta, shipment_key) AS b
  FROM sent JOIN opening USING (part_no)
  UNION ALL SELECT part_no, 'stock', NULL, NULL, 0, opening FROM opening WHERE opening > 0
  UNION ALL SELECT part_no, 'none', NULL, NULL, greatest(opening, 0) + coalesce((SELECT sum(qty) FROM sent WHERE sent.part_no = opening.part_no), 0), 1e18
  FROM opening)
SELECT order_line_id, part_no, customer_code, ship_day, source, shipment_key, eta,
       CAST(least(w.b, s.b) - greatest(w.b - w.qty, s.a) AS BIGINT) AS qty,
       CASE source WHEN 'stock' THEN 0 WHEN 'shipment' THEN greatest(date_diff('day', ship_day, eta), 0) END AS days_late
FROM wanted w JOIN sources s USING (part_no)
WHERE least(w.b, s.b) > greatest(w.b - w.qty, s.a)
"""
