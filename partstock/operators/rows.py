"""Row-order operators: copies, first-wins keys and dense ids.

Sheet rows are identified by their source position ``(_src_file,
_src_row)``; a row delivered twice appears twice with the same position.
Every operator here works on positions, never on a global sort:

* :func:`collapse_copies` folds the copies of each position into one row
  with a ``_copies`` count.  It is a hash aggregate, so even a row delivered
  millions of times is pre-combined map-side before the shuffle.
* :func:`expand_copies` turns the count back into rows at the very end.
* :func:`first_per_key` finds, per key, the earliest position with a
  partially-aggregated ``min`` and flags it with an equi-join on
  ``(key, position)``, which spreads evenly even when one key holds a third
  of all rows.
* :func:`dense_ids` numbers rows 1, 2, 3, ... in source order.  Positions
  are cut into blocks of ``BLOCK_ROWS`` sheet rows; only the per-block
  totals (one row per block) are accumulated in a single task, and rows are
  numbered inside their block, so no task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION = ("_src_file", "_src_row")
COPIES = "_copies"
COPY = "_copy"

# Sheet rows per numbering block.
BLOCK_ROWS = 1 << 20


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per source position, with the number of copies in ``_copies``.

    Copies are equal in every column, so any copy's values stand for all of
    them.  The aggregate is partial on the map side, so a row delivered many
    times is folded before the shuffle.
    """
    others = [c for c in df.columns if c not in POSITION]
    return df.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias(COPIES), *[F.any_value(c).alias(c) for c in others]
    )


def expand_copies(df: DataFrame, count_col: str = COPIES) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``_copy``."""
    return df.withColumn(COPY, F.explode(F.sequence(F.lit(1).cast("long"), F.col(count_col).cast("long"))))


def first_per_key(df: DataFrame, key: str, flag: str = "_first") -> DataFrame:
    """Flag, for each non-NULL key, the row at the earliest source position.

    ``df`` must hold one row per position (see :func:`collapse_copies`).  Rows
    are shuffled by (key, position) for the join back, which spreads evenly
    however many rows one key holds; the per-key minimum is a partial
    aggregate, one row per key.  Keys are compared NULL-safely, so rows with
    a NULL key may be flagged too; callers give them a reason of their own.
    """
    spread = df.repartition(key, *POSITION)
    winners = spread.groupBy(key).agg(F.min(F.struct(*POSITION)).alias("_w")).select(
        F.col(key).alias("_wk"), F.col("_w._src_file").alias("_wf"), F.col("_w._src_row").alias("_wr")
    )
    cond = (
        spread[key].eqNullSafe(winners["_wk"])
        & (spread["_src_file"] == winners["_wf"])
        & (spread["_src_row"] == winners["_wr"])
    )
    return (
        spread.join(winners, cond, "left")
        .withColumn(flag, F.col("_wk").isNotNull() | F.col("_wf").isNotNull())
        .drop("_wk", "_wf", "_wr")
    )


def dense_ids(
    df: DataFrame,
    id_col: str,
    weight: Column | str = COPIES,
    by_file: bool = False,
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Give each row the first of ``weight`` consecutive ids, in source order.

    Adds ``id_col`` holding the row's first id.  Ids start at 1 and have no
    gaps; with ``by_file`` they start anew in each file.  Rows with one position
    follow each other.  Rows are shuffled once
    by (file, block) for the numbering inside each block, and the weight is
    computed behind that shuffle, so the block totals can read it too; only
    they (one row per block) meet in a single task.  So are the columns that
    ``derive`` adds, which the weight may use.
    """
    block = F.floor(F.col("_src_row") / F.lit(BLOCK_ROWS))
    weight = F.col(weight) if isinstance(weight, str) else weight
    blocked = derive(df.repartition("_src_file", block)).withColumns({"_block": block, "_w": weight})
    totals = blocked.groupBy("_src_file", "_block").agg(F.sum("_w").alias("_block_total"))
    order = Window.partitionBy("_src_file").orderBy("_block") if by_file else Window.orderBy("_src_file", "_block")
    order = order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_src_file", "_block", F.coalesce(F.sum("_block_total").over(order), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_src_file", "_block").orderBy("_src_row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    numbered = blocked.withColumn("_before", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    return (
        numbered.join(offsets, ["_src_file", "_block"], "left")
        .withColumn(id_col, (F.col("_offset") + F.col("_before") + 1).cast("long"))
        .drop("_block", "_w", "_offset", "_before")
    )
