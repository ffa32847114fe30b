"""Daily inventory projection.

``balance(p, d) = opening(p) + Σ receipts(p, t) − Σ firm demand(p, t)`` for
horizon days ``t ≤ d``.  The plan is two shuffles, whatever the data size:

1. movements are summed per (part, day).  The aggregate is partial on the map
   side, so a part that holds a tenth of all order lines is pre-combined before
   the shuffle.
2. a running sum per part over its opening and the days on which it moves, at
   most 182 rows, so no partition can grow with the data.  Movements of unknown
   parts have no opening before them and fall away, with no join.

Days without movements repeat the balance before them.  They are added last, as
rows are passed on, so they are never shuffled, sorted or held in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partstock.functions.calendar import horizon, in_horizon, is_firm, ship_day


def master_parts(products: DataFrame) -> DataFrame:
    """Master parts with their opening stock (0 when NULL) and source position."""
    return products.select(
        "part_no",
        F.coalesce(F.col("opening_stock"), F.lit(0)).cast("long").alias("opening"),
        F.struct("_src_file", "_src_row").alias("_pos"),
    )


def receipt_rows(shipments: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every loaded shipment arriving inside the horizon, whatever its status."""
    return shipments.filter(in_horizon(F.col("eta"), as_of)).select(
        "part_no", F.col("eta").alias("day"), F.col("qty").cast("long").alias("qty")
    )


def demand_rows(orders: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Firm order lines shipping inside the horizon, on the actual date when known."""
    day = ship_day(F.col("actual_ship_date"), F.col("estimated_ship_date"))
    return (
        orders.filter(is_firm(F.col("status")))
        .select("part_no", day.alias("day"), F.col("qty").cast("long").alias("qty"))
        .filter(in_horizon(F.col("day"), as_of))
    )


def movements(receipts: DataFrame, demand: DataFrame) -> DataFrame:
    """Signed flows as (part_no, day, receipts, demand) rows."""
    return receipts.select(
        "part_no", "day", F.col("qty").alias("receipts"), F.lit(0).cast("long").alias("demand")
    ).unionByName(
        demand.select(
            "part_no", "day", F.lit(0).cast("long").alias("receipts"), F.col("qty").alias("demand")
        )
    )


def daily_flows(moves: DataFrame) -> DataFrame:
    """Movements summed per (part_no, day); NULL quantities add nothing."""
    return moves.groupBy("part_no", "day").agg(
        F.coalesce(F.sum("receipts"), F.lit(0)).cast("long").alias("receipts"),
        F.coalesce(F.sum("demand"), F.lit(0)).cast("long").alias("demand"),
    )


def project(
    parts: DataFrame, moves: DataFrame, as_of: dt.date | str | None = None, keep: tuple[str, ...] = (), daily: bool = True
) -> DataFrame:
    """Daily receipts, demand and balance of every part over the horizon.

    ``parts`` holds one row per part with ``part_no`` and ``opening``;
    ``moves`` holds (part_no, day, receipts, demand) rows.  Movements outside the
    horizon, or of parts not in ``parts``, are ignored.  Columns of ``parts`` to
    ``keep`` are told on every day.

    Unless ``daily``, days without movements are left out, but for the horizon's first:
    a balance holds from its ``day`` up to the day before ``until``.
    """
    start, end = horizon(as_of)
    none = F.lit(0).cast("long")
    opened = parts.select(
        "part_no",
        F.lit(start).alias("day"),
        none.alias("receipts"),
        none.alias("demand"),
        F.col("opening").cast("long").alias("opening"),
        F.struct(F.lit(True).alias("_known"), *keep).alias("_about"),
    )
    moved = daily_flows(moves.filter(in_horizon(F.col("day"), as_of)))
    # Openings come before the movements of their day, which is told by its last row.
    by_day = Window.partitionBy("part_no").orderBy("day", F.col("_about").isNull())
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = (
        opened.unionByName(moved, allowMissingColumns=True)
        .select(
            "part_no",
            "day",
            F.coalesce(F.lead("day").over(by_day), F.lit(end + dt.timedelta(days=1))).alias("until"),
            "receipts",
            "demand",
            (F.max("opening").over(running) + F.sum(F.col("receipts") - F.col("demand")).over(running)).alias("balance"),
            F.max("_about").over(running).alias("_about"),
        )
        .filter(F.col("_about").isNotNull() & (F.col("day") < F.col("until")))
        .select("part_no", "day", "until", "receipts", "demand", "balance", *[F.col("_about")[c].alias(c) for c in keep])
    )
    return every_day(changes) if daily else changes


def every_day(changes: DataFrame) -> DataFrame:
    """Repeat each balance for the days that it holds; rows stay in their order."""
    flow = lambda c: F.when(F.col("_later") == 0, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c)
    told = {"day": F.date_add("day", F.col("_later")).alias("day"), "receipts": flow("receipts"), "demand": flow("demand")}
    days = F.explode(F.sequence(F.lit(0), F.datediff("until", "day") - 1))
    return changes.withColumn("_later", days).select(*[told.get(c, F.col(c)) for c in changes.columns if c != "until"])


def projection(products: DataFrame, shipments: DataFrame, orders: DataFrame, as_of=None, daily: bool = True) -> DataFrame:
    """The inventory projection from the loaded products, shipments and orders."""
    moves = movements(receipt_rows(shipments, as_of), demand_rows(orders, as_of))
    return project(master_parts(products), moves, as_of, daily=daily)
