"""Inventory queries: projection, report and the views built on them.

Every function takes a Spark session, the folder holding the extracts and
an optional ``as_of`` date (default 2025-06-16) that fixes the 181-day
horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partstock.functions.calendar import as_date, horizon, horizon_days, in_horizon, is_firm, month_ends
from partstock.operators import inventory as inv
from partstock.operators import reporting as rep
from partstock.plans import loads
from partstock.plans import sqltext as Q
from partstock.plans.loads import order_lines, order_load, product_load, shipment_load
from partstock.sources import sheets as S
from partstock.sources import store

AsOf = dt.date | str | None


def inventory_projection(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily receipts, firm demand and balance of every master part over the horizon."""
    return inv.projection(
        product_load(spark, tables_dir),
        shipment_load(spark, tables_dir),
        order_lines(spark, tables_dir),
        as_of,
    )


def report_frame(spark: SparkSession, tables_dir: str, as_of: AsOf = None, daily: bool = True) -> DataFrame:
    """The long-form report, without writing it; unless ``daily``, only where balances change."""
    return rep.report(
        product_load(spark, tables_dir),
        shipment_load(spark, tables_dir),
        order_lines(spark, tables_dir),
        S.read_aliases(spark, tables_dir),
        S.read_excluded(spark, tables_dir),
        as_of,
        daily,
    ).drop("_pos")


def inventory_matrix(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The report as users open it: a row per reported part, a column of balances per day."""
    start, end = horizon(as_of)
    days = [str(start + dt.timedelta(days=k)) for k in range((end - start).days + 1)]
    changes = report_frame(spark, tables_dir, as_of, daily=False)
    # A part's changes are a short list, which is filled up with the days between them.
    by_part = changes.groupBy("part_no", "model").agg(F.sort_array(F.collect_list(F.struct("day", "until", "balance"))).alias("changes"))
    balances = F.flatten(F.transform("changes", lambda c: F.array_repeat(c["balance"], F.datediff(c["until"], c["day"]))))
    return by_part.withColumn("balances", balances).select("model", "part_no", *[F.get("balances", F.lit(k)).alias(d) for k, d in enumerate(days)])


def inventory_report(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, output_dir: str | None = None
) -> DataFrame:
    """Inventory report, written as a run-stamped dataset and returned from it.

    Rows are written in report order: reported parts by master position,
    then days ascending.  That order holds within and across the files by
    name; a frame read from them has no order of its own.
    """
    report = rep.report(
        product_load(spark, tables_dir),
        shipment_load(spark, tables_dir),
        order_lines(spark, tables_dir),
        S.read_aliases(spark, tables_dir),
        S.read_excluded(spark, tables_dir),
        as_of,
        daily=False,
    )
    path = store.write_stamped(rep.in_order(report), "inventory_report", output_dir)
    return spark.read.parquet(path)


def daily_receipts(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Inbound quantity per master part and arrival day inside the horizon."""
    rows = inv.receipt_rows(shipment_load(spark, tables_dir), as_of)
    parts = product_load(spark, tables_dir).select("part_no")
    return (
        rows.join(parts, "part_no", "left_semi")
        .groupBy("part_no", "day")
        .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty"))
    )


def daily_demand(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Firm outbound quantity per master part and ship day inside the horizon."""
    rows = inv.demand_rows(order_lines(spark, tables_dir), as_of)
    parts = product_load(spark, tables_dir).select("part_no")
    return (
        rows.groupBy("part_no", "day")
        .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty"))
        .join(parts, "part_no", "left_semi")
    )


def opening_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening stock of every master part; NULL stock opens at 0."""
    return inv.master_parts(product_load(spark, tables_dir)).select("part_no", "opening")


def parts_in_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of master parts holding positive opening stock."""
    return product_load(spark, tables_dir).agg(
        F.count_if(F.col("opening_stock") > 0).cast("long").alias("parts")
    )


def part_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per master part: excluded or not, and the part it reports as."""
    return rep.resolve_parts(
        product_load(spark, tables_dir), S.read_aliases(spark, tables_dir), S.read_excluded(spark, tables_dir)
    ).select("part_no", "excluded", "reported_part")


def report_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report row order: reported parts numbered by earliest master position."""
    return rep.positions(
        rep.resolve_parts(
            product_load(spark, tables_dir), S.read_aliases(spark, tables_dir), S.read_excluded(spark, tables_dir)
        )
    )


def shortage_list(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Reported parts that go below zero: first shortage day, depth and duration."""
    r = report_frame(spark, tables_dir, as_of)
    neg = F.col("balance") < 0
    return (
        # A part has one model; as a key, unlike as a value, it needs no sort.
        r.groupBy("part_no", "model")
        .agg(
            F.min(F.when(neg, F.col("day"))).alias("first_short_day"),
            F.min("balance").cast("long").alias("min_balance"),
            F.count_if(neg).cast("int").alias("short_days"),
            F.count_if(neg & F.col("month_end")).cast("int").alias("month_end_short_days"),
        )
        .filter(F.col("short_days") > 0)
    )


def month_end_positions(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each reported part's stock on every month end of the horizon."""
    r = report_frame(spark, tables_dir, as_of)
    return r.filter(F.col("month_end")).select(
        "part_no", "day", "model", "balance", (F.col("balance") < 0).alias("negative")
    )


def report_display_text(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The report as text: dates yyyy-MM-dd, balances with thousands separators."""
    r = report_frame(spark, tables_dir, as_of)
    return r.select(
        "part_no",
        "model",
        F.date_format("day", "yyyy-MM-dd").alias("day"),
        F.format_number(F.col("balance"), 0).alias("balance"),
        "flag",
    )


def monthly_flow(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Receipts, firm demand and net flow per master part and calendar month."""
    p = inventory_projection(spark, tables_dir, as_of)
    return (
        p.groupBy("part_no", F.trunc("day", "month").alias("month"))
        .agg(F.sum("receipts").cast("long").alias("receipts"), F.sum("demand").cast("long").alias("demand"))
        .withColumn("net", F.col("receipts") - F.col("demand"))
    )


def stock_value_month_end(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Month-end stock value per reported part at the master unit price."""
    me = month_end_positions(spark, tables_dir, as_of)
    prices = product_load(spark, tables_dir).select("part_no", "unit_price")
    return me.join(prices, "part_no", "left").select(
        "part_no",
        "day",
        "balance",
        "unit_price",
        (F.col("balance") * F.col("unit_price").cast("long")).alias("value"),
    )


def parts_never_moving(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Unexcluded master parts with no counted receipt or demand in the horizon."""
    products = product_load(spark, tables_dir)
    moved = inv.receipt_rows(shipment_load(spark, tables_dir), as_of).select("part_no").unionByName(
        inv.demand_rows(order_lines(spark, tables_dir), as_of).select("part_no")
    ).distinct()
    return (
        inv.master_parts(products)
        .select("part_no", "opening")
        .join(S.read_excluded(spark, tables_dir), "part_no", "left_anti")
        .join(moved, "part_no", "left_anti")
    )


def open_order_backlog(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Firm, unshipped lines dated before the horizon or undated, which it leaves out."""
    start, _ = horizon(as_of)
    o = order_load(spark, tables_dir)
    est = F.col("estimated_ship_date")
    return o.filter(
        is_firm(F.col("status"))
        & F.col("actual_ship_date").isNull()
        & (est.isNull() | (est < F.lit(start)))
    ).select(
        "order_line_id",
        "part_no",
        "estimated_ship_date",
        "qty",
        F.datediff(F.lit(start), est).alias("days_overdue"),
    )


def receipt_status_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Counted inbound shipments per status: every status, cancel included, counts."""
    s = shipment_load(spark, tables_dir).filter(in_horizon(F.col("eta"), as_of))
    parts = product_load(spark, tables_dir).select("part_no")
    return (
        s.join(parts, "part_no", "left_semi")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("shipments"), F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("qty"))
    )


def month_end_days(as_of: AsOf = None) -> list[dt.date]:
    return month_ends(as_of)


__all__ = [
    "inventory_projection",
    "inventory_report",
    "daily_receipts",
    "daily_demand",
    "opening_balances",
    "parts_in_stock",
    "part_resolution",
    "report_positions",
    "shortage_list",
    "month_end_positions",
    "report_display_text",
    "monthly_flow",
    "stock_value_month_end",
    "parts_never_moving",
    "open_order_backlog",
    "receipt_status_summary",
    "is_firm",
]


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default horizon.

_START, _END = horizon(None)
_H = f"BETWEEN DATE '{_START}' AND DATE '{_END}'"
_FIRM = Q.firm("status")

_MOVES_SQL = f"""
rec AS (SELECT part_no, eta AS day, sum(qty) AS q FROM ({loads.SHIPMENT_LOAD_SQL}) s
        WHERE eta {_H} GROUP BY ALL),
dem AS (SELECT part_no, coalesce(actual_ship_date, estimated_ship_date) AS day, coalesce(sum(qty), 0) AS q
        FROM ({loads.ORDER_LOAD_SQL}) o
        WHERE {_FIRM} AND coalesce(actual_ship_date, estimated_ship_date) {_H} GROUP BY ALL),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '{_START}', DATE '{_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
"""

INVENTORY_PROJECTION_SQL = f"""
WITH prod AS ({loads.PRODUCT_LOAD_SQL}),
{_MOVES_SQL},
grid AS (SELECT p.part_no, d.day, CAST(coalesce(p.opening_stock, 0) AS BIGINT) AS opening FROM prod p, days d)
SELECT g.part_no, g.day, CAST(coalesce(r.q, 0) AS BIGINT) AS receipts, CAST(coalesce(m.q, 0) AS BIGINT) AS demand,
       CAST(g.opening + sum(coalesce(r.q, 0) - coalesce(m.q, 0)) OVER (PARTITION BY g.part_no ORDER BY g.day) AS BIGINT)
         AS balance
FROM grid g LEFT JOIN rec r USING (part_no, day) LEFT JOIN dem m USING (part_no, day)
"""

PART_RESOLUTION_SQL = f"""
SELECT p.part_no, e.part_no IS NOT NULL AS excluded,
       CASE WHEN e.part_no IS NULL THEN coalesce(a.part_no, p.part_no) END AS reported_part
FROM ({loads.PRODUCT_LOAD_SQL}) p
LEFT JOIN excluded_parts e ON e.part_no = p.part_no
LEFT JOIN part_aliases a ON a.alias = p.part_no
"""

REPORT_POSITIONS_SQL = f"""
WITH r AS ({PART_RESOLUTION_SQL.replace("SELECT p.part_no,", "SELECT p._src_file, p._src_row, p.part_no,", 1)})
SELECT reported_part AS part_no,
       row_number() OVER (ORDER BY min(struct_pack(f := _src_file, r := _src_row))) AS position
FROM r WHERE reported_part IS NOT NULL GROUP BY reported_part
"""

INVENTORY_REPORT_SQL = f"""
WITH prod AS ({loads.PRODUCT_LOAD_SQL}),
proj AS ({INVENTORY_PROJECTION_SQL}),
res AS ({PART_RESOLUTION_SQL}),
folded AS (SELECT res.reported_part AS part_no, proj.day, CAST(sum(proj.balance) AS BIGINT) AS balance
           FROM proj JOIN res USING (part_no) WHERE res.reported_part IS NOT NULL GROUP BY ALL)
SELECT f.part_no, f.day, prod.model, f.balance, f.day = last_day(f.day) AS month_end,
       CASE WHEN f.balance < 0 AND f.day = last_day(f.day) THEN 'negative_month_end'
            WHEN f.balance < 0 THEN 'negative'
            WHEN f.day = last_day(f.day) THEN 'month_end' ELSE 'plain' END AS flag
FROM folded f LEFT JOIN prod ON prod.part_no = f.part_no
"""

DAILY_RECEIPTS_SQL = f"""
WITH {_MOVES_SQL}
SELECT part_no, day, CAST(q AS BIGINT) AS qty FROM rec
WHERE part_no IN (SELECT part_no FROM ({loads.PRODUCT_LOAD_SQL}) p)
"""

DAILY_DEMAND_SQL = f"""
WITH {_MOVES_SQL}
SELECT part_no, day, CAST(q AS BIGINT) AS qty FROM dem
WHERE part_no IN (SELECT part_no FROM ({loads.PRODUCT_LOAD_SQL}) p)
"""

OPENING_BALANCES_SQL = f"""
SELECT part_no, CAST(coalesce(opening_stock, 0) AS BIGINT) AS opening FROM ({loads.PRODUCT_LOAD_SQL}) p
"""

PARTS_IN_STOCK_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE opening_stock > 0) AS BIGINT) AS parts FROM ({loads.PRODUCT_LOAD_SQL}) p
"""

SHORTAGE_LIST_SQL = f"""
SELECT part_no, any_value(model) AS model, min(day) FILTER (WHERE balance < 0) AS first_short_day,
       CAST(min(balance) AS BIGINT) AS min_balance,
       CAST(count(*) FILTER (WHERE balance < 0) AS INTEGER) AS short_days,
       CAST(count(*) FILTER (WHERE balance < 0 AND month_end) AS INTEGER) AS month_end_short_days
FROM ({INVENTORY_REPORT_SQL}) r GROUP BY part_no HAVING count(*) FILTER (WHERE balance < 0) > 0
"""

MONTH_END_POSITIONS_SQL = f"""
SELECT part_no, day, model, balance, balance < 0 AS negative FROM ({INVENTORY_REPORT_SQL}) r WHERE month_end
"""

REPORT_DISPLAY_TEXT_SQL = f"""
SELECT part_no, model, strftime(day, '%Y-%m-%d') AS day, format('{{:,}}', balance) AS balance, flag
FROM ({INVENTORY_REPORT_SQL}) r
"""

MONTHLY_FLOW_SQL = f"""
SELECT part_no, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(receipts) AS BIGINT) AS receipts,
       CAST(sum(demand) AS BIGINT) AS demand, CAST(sum(receipts) - sum(demand) AS BIGINT) AS net
FROM ({INVENTORY_PROJECTION_SQL}) p GROUP BY ALL
"""

STOCK_VALUE_MONTH_END_SQL = f"""
SELECT m.part_no, m.day, m.balance, p.unit_price, CAST(m.balance * p.unit_price AS BIGINT) AS value
FROM ({MONTH_END_POSITIONS_SQL}) m LEFT JOIN ({loads.PRODUCT_LOAD_SQL}) p USING (part_no)
"""

PARTS_NEVER_MOVING_SQL = f"""
WITH {_MOVES_SQL}
SELECT part_no, CAST(coalesce(opening_stock, 0) AS BIGINT) AS opening FROM ({loads.PRODUCT_LOAD_SQL}) p
WHERE part_no NOT IN (SELECT part_no FROM excluded_parts)
  AND part_no NOT IN (SELECT part_no FROM rec WHERE part_no IS NOT NULL)
  AND part_no NOT IN (SELECT part_no FROM dem WHERE part_no IS NOT NULL)
"""

OPEN_ORDER_BACKLOG_SQL = f"""
SELECT order_line_id, part_no, estimated_ship_date, qty,
       CAST(DATE '{_START}' - estimated_ship_date AS INTEGER) AS days_overdue
FROM ({loads.ORDER_LOAD_SQL}) o
WHERE {_FIRM} AND actual_ship_date IS NULL AND (estimated_ship_date IS NULL OR estimated_ship_date < DATE '{_START}')
"""

RECEIPT_STATUS_SUMMARY_SQL = f"""
SELECT status, count(*) AS shipments, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty
FROM ({loads.SHIPMENT_LOAD_SQL}) s
WHERE eta {_H} AND part_no IN (SELECT part_no FROM ({loads.PRODUCT_LOAD_SQL}) p)
GROUP BY status
"""


# ----------------------------------------------------------------------------
# Demand forecast.

# Days of order history before the horizon that the forecast learns from.
FORECAST_HISTORY_DAYS = 182


def forecast_demand(
    products: DataFrame, orders: DataFrame, as_of: AsOf = None, history_days: int = FORECAST_HISTORY_DAYS
) -> DataFrame:
    """Weekday-aware forecast of firm daily demand per master part over the horizon.

    The rate for a part and weekday is its firm demand shipped on that
    weekday during the ``history_days`` before the horizon, divided by the
    number of such weekdays in that window.  Each horizon day gets its
    weekday's rate next to the demand already known from firm orders, so a
    plan can use known orders first and the forecast beyond them.
    """
    start, _ = horizon(as_of)
    first = start - dt.timedelta(days=history_days)
    day = F.coalesce(F.col("actual_ship_date"), F.col("estimated_ship_date"))
    history = (
        orders.filter(is_firm(F.col("status")))
        .select("part_no", day.alias("day"), F.col("qty").cast("long").alias("qty"))
        .filter(F.col("day").between(F.lit(first), F.lit(start - dt.timedelta(days=1))))
        .groupBy("part_no", F.dayofweek("day").alias("weekday"))
        .agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"))
    )
    weekdays = [(first + dt.timedelta(days=i)).isoweekday() % 7 + 1 for i in range(history_days)]
    counts = {w: weekdays.count(w) for w in range(1, 8)}
    per_weekday = F.create_map(*[x for w, n in counts.items() for x in (F.lit(w), F.lit(n))])
    rates = history.select(
        "part_no", "weekday", (F.col("qty") / F.element_at(per_weekday, F.col("weekday"))).alias("rate")
    )
    known = (
        inv.demand_rows(orders, as_of)
        .groupBy("part_no", "day")
        .agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("known_demand"))
    )
    grid = products.select("part_no", F.explode(horizon_days(as_of)).alias("day"))
    return (
        grid.withColumn("weekday", F.dayofweek("day"))
        .join(rates, ["part_no", "weekday"], "left")
        .join(known, ["part_no", "day"], "left")
        .select(
            "part_no",
            "day",
            F.coalesce(F.col("known_demand"), F.lit(0)).cast("long").alias("known_demand"),
            F.coalesce(F.col("rate"), F.lit(0.0)).cast("double").alias("forecast"),
        )
    )


def placed_by(as_of: AsOf | Column) -> Column:
    """Whether an order line was known on a day; lines without an order date always are."""
    day = as_of if isinstance(as_of, Column) else F.lit(as_date(as_of))
    return F.col("order_date").isNull() | (F.col("order_date") <= day)


def demand_forecast(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Forecast firm daily demand per master part for the horizon from the orders known by ``as_of``."""
    return forecast_demand(product_load(spark, tables_dir), order_lines(spark, tables_dir).filter(placed_by(as_of)), as_of)
