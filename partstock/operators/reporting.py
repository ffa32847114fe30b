"""Inventory report: exclusions, variant folding, model, flags and order.

Exclusion tests the raw master part number before aliasing, so an excluded
variant adds nothing while an excluded main part still reports, holding
only its variants.  Aliases are one hop: no target is itself an alias.

Balances are sums, so folding parts together commutes with accumulation.
The report therefore folds the *sparse* daily flows and the openings onto
the reported part first and projects once, instead of summing the dense
(part × day) projection: the join touches movement rows, not the grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partstock.functions.calendar import is_month_end, shortage_flag
from partstock.operators import inventory as inv
from partstock.operators.rows import dense_ids


def resolve_parts(products: DataFrame, aliases: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per master part: excluded flag and the part it reports as (NULL when excluded)."""
    ex = excluded.select("part_no", F.lit(True).alias("excluded")).dropDuplicates(["part_no"])
    al = aliases.select(F.col("alias").alias("part_no"), F.col("part_no").alias("_target"))
    res = (
        products.select("part_no", "model", "opening_stock", "_src_file", "_src_row")
        .join(ex, "part_no", "left")
        .join(al, "part_no", "left")
    )
    excluded_flag = F.coalesce(F.col("excluded"), F.lit(False))
    return res.select(
        "part_no",
        excluded_flag.alias("excluded"),
        F.when(~excluded_flag, F.coalesce(F.col("_target"), F.col("part_no"))).alias("reported_part"),
        "model",
        "opening_stock",
        "_src_file",
        "_src_row",
    )


def reported_parts(resolution: DataFrame) -> DataFrame:
    """One row per reported part: summed opening, earliest member position and
    the part's own model, which it keeps when it is excluded itself or
    reports as another part."""
    as_member = F.struct(F.col("reported_part").alias("part"), F.col("opening_stock").alias("stock"),
                         F.struct("_src_file", "_src_row").alias("pos"), F.lit(None).cast("string").alias("model"))
    as_itself = F.struct(F.col("part_no").alias("part"), F.lit(None).cast("int").alias("stock"),
                         F.lit(None).cast("struct<_src_file: string, _src_row: bigint>").alias("pos"), F.col("model").alias("model"))
    return (
        resolution.select(F.inline(F.array(as_member, as_itself)))
        .filter("part is not null")
        .groupBy(F.col("part").alias("part_no"))
        .agg(
            F.coalesce(F.sum("stock"), F.lit(0)).cast("long").alias("opening"),
            F.min("pos").alias("_pos"),
            F.max("model").alias("model"),
        )
        .filter(F.col("_pos").isNotNull())
    )


def positions(resolution: DataFrame) -> DataFrame:
    """Reported parts numbered 1, 2, 3, ... by earliest member position in the master.

    Each master row belongs to exactly one reported part, so earliest
    positions are distinct and the block-wise dense numbering applies.
    """
    parts = reported_parts(resolution).select(
        "part_no",
        F.col("_pos._src_file").alias("_src_file"),
        F.col("_pos._src_row").alias("_src_row"),
        F.lit(1).cast("long").alias("_one"),
    )
    return dense_ids(parts, "position", weight="_one").select("part_no", "position")


def report(
    products: DataFrame,
    shipments: DataFrame,
    orders: DataFrame,
    aliases: DataFrame,
    excluded: DataFrame,
    as_of: dt.date | str | None = None,
    daily: bool = True,
) -> DataFrame:
    """Long-form inventory report: one row per reported part and horizon day.

    ``_pos``, the part's place in the master, gives the rows their order.  Unless
    ``daily``, there are rows only for days on which a part moves; :func:`every_day`
    adds the others.
    """
    resolution = resolve_parts(products, aliases, excluded)
    parts = reported_parts(resolution)
    members = resolution.filter(F.col("reported_part").isNotNull()).select("part_no", "reported_part")
    flows = inv.daily_flows(
        inv.movements(inv.receipt_rows(shipments, as_of), inv.demand_rows(orders, as_of))
    )
    folded = flows.join(members, "part_no").select(
        F.col("reported_part").alias("part_no"), "day", "receipts", "demand"
    )
    changes = inv.project(parts, folded, as_of, keep=("model", "_pos"), daily=False).drop("receipts", "demand")
    return every_day(changes) if daily else changes


def every_day(changes: DataFrame) -> DataFrame:
    """The whole report from its balances as they change, in the order of these."""
    month_end = is_month_end(F.col("day"))
    return inv.every_day(changes).select(
        "part_no",
        "day",
        "model",
        "balance",
        month_end.alias("month_end"),
        shortage_flag(F.col("balance"), month_end).alias("flag"),
        "_pos",
    )


def in_order(changes: DataFrame) -> DataFrame:
    """The whole report in report order.  It is sorted before the days without
    movements are added, so the sort is of few rows."""
    return every_day(changes.orderBy("_pos", "day")).drop("_pos")
