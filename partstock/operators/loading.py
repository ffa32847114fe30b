"""Turning sheet extracts into typed, keyed tables.

Each loader returns *units*: every unit that enters the load, with its
cleaned and typed values and a ``reason`` that is NULL when the unit is
accepted and one of ``null_key``, ``too_long``, ``bad_type`` or
``duplicate_key`` when it is set aside.  The loaded table and the rejects
are two filters of the same units, so they always add up to the input and
one cached or staged units frame feeds both.

Units are source rows for products, orders and installers, and merged
(part, arrival day) groups for shipments.

Text is cleaned as the extract is scanned, before the first shuffle: the
work spreads over every scan split, and the exchange that the later branches
(key test, block totals) share carries cleaned rows, so the cleaning runs
once per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partstock.functions import parse
from partstock.functions.text import any_longer_than, clean_strings, longer_than
from partstock.operators.rows import (
    COPIES,
    COPY,
    collapse_copies,
    dense_ids,
    expand_copies,
    first_per_key,
)
from partstock.sources.sheets import INSTALLER_SHEET, ORDER_SHEET, PRODUCT_SHEET, SHIPMENT_SHEET

REASON = "reason"
NULL_KEY = "null_key"
TOO_LONG = "too_long"
BAD_TYPE = "bad_type"
DUPLICATE_KEY = "duplicate_key"

# Longest text a loaded column holds, in UTF-16 code units.
MAX_TEXT = 255

PRODUCT_INT_COLUMNS = ("unit_price", "lead_time", "opening_stock")
PRODUCT_COLUMNS = (*PRODUCT_SHEET.columns, "_src_file", "_src_row")

SHIPMENT_DATE_COLUMNS = ("po_date", "ex_factory_date", "etd", "eta", "original_eta")
SHIPMENT_TEXT_COLUMNS = ("item", "po_no", "part_no", "ship_method", "eta_year", "status")
SHIPMENT_COLUMNS = (
    "shipment_key", "po_date", "item", "po_no", "part_no", "qty", "ex_factory_date",
    "etd", "eta", "original_eta", "ship_method", "eta_year", "status",
)

ORDER_DATE_COLUMNS = ("order_date", "actual_ship_date", "estimated_ship_date", "delivery_date")
ORDER_COLUMNS = ("order_line_id", "_src_file", "_src_row", *ORDER_SHEET.columns)

INSTALLER_COLUMNS = ("installer", "customer_code", "_src_file", "_src_row")

REJECT_COLUMNS = ("source_table", "_src_file", "_src_row", REASON)


def _first_reason(*rules: tuple[Column, str]) -> Column:
    out = None
    for cond, name in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _keyed_units(cleaned: DataFrame, key: str, pre_reason: Column, collation: str | None = None) -> DataFrame:
    """First accepted row per key wins; later rows of the key are duplicates.

    ``cleaned`` holds one row per source position with ``_copies``;
    ``pre_reason`` is the reason found before the key test.  Rejected rows
    never claim a key.  Keys compare exactly unless ``collation`` names a
    Spark collation, such as ``UTF8_LCASE_RTRIM`` to ignore case and
    trailing spaces the way a case-insensitive database key would.
    """
    key_col = F.col(key) if collation is None else F.collate(F.col(key), collation)
    staged = cleaned.withColumn("_pre", pre_reason).withColumn(
        "_key", F.when(F.col("_pre").isNull(), key_col)
    )
    flagged = expand_copies(first_per_key(staged, "_key"))
    reason = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("_first") & (F.col(COPY) == 1), F.lit(None).cast("string"))
        .otherwise(F.lit(DUPLICATE_KEY))
    )
    return flagged.withColumn(REASON, reason).drop("_pre", "_key", "_first", COPY, COPIES)


def rekeyed_units(units: DataFrame, key: str) -> DataFrame:
    """Units of several loads as one load's: the first accepted row of each key wins."""
    pre = F.when(F.col(REASON) != DUPLICATE_KEY, F.col(REASON))
    return _keyed_units(collapse_copies(units.withColumn(REASON, pre)), key, F.col(REASON)).select(units.columns)


def product_units(sheet: DataFrame, collation: str | None = None, decimals: Mapping[str, str] | None = None) -> DataFrame:
    """Product master rows, cleaned and typed, keyed by part number.

    ``decimals`` gives number columns a decimal type; their values may then have
    fractions, which are rounded half away from zero.
    """
    cols = list(PRODUCT_SHEET.columns)
    cleaned = collapse_copies(clean_strings(sheet, cols))
    typed = {c: parse.parse_int(c) for c in PRODUCT_INT_COLUMNS} | {c: parse.parse_decimal(c, kind) for c, kind in (decimals or {}).items()}
    pre = _first_reason(
        (F.col("part_no").isNull(), NULL_KEY),
        (any_longer_than(cols, MAX_TEXT), TOO_LONG),
        (_any([F.col(c).isNotNull() & value.isNull() for c, value in typed.items()]), BAD_TYPE),
    )
    units = _keyed_units(cleaned, "part_no", pre, collation)
    return units.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in PRODUCT_COLUMNS],
        REASON,
    )


def installer_units(sheet: DataFrame, collation: str | None = None) -> DataFrame:
    """Installer rows, cleaned, keyed by installer name."""
    cols = list(INSTALLER_SHEET.columns)
    cleaned = collapse_copies(clean_strings(sheet, cols))
    pre = _first_reason(
        (F.col("installer").isNull(), NULL_KEY),
        (any_longer_than(cols, MAX_TEXT), TOO_LONG),
    )
    return _keyed_units(cleaned, "installer", pre, collation).select(*INSTALLER_COLUMNS, REASON)


def judged_orders(cleaned: DataFrame) -> DataFrame:
    """Adds the typed values, named ``_typed_*``, and why a line is set aside:
    ``too_long`` first, then ``bad_type``.  A value is bad if it has no typed one."""
    typed = {f"_typed_{c}": parse.parse_date(c) for c in ORDER_DATE_COLUMNS} | {"_typed_qty": parse.parse_int("qty")}
    bad = [F.col(c).isNotNull() & F.col(f"_typed_{c}").isNull() for c in (*ORDER_DATE_COLUMNS, "qty")]
    reason = _first_reason((any_longer_than(list(ORDER_SHEET.columns), MAX_TEXT), TOO_LONG), (_any(bad), BAD_TYPE))
    return cleaned.withColumns(typed).withColumn(REASON, reason)


def order_units(sheet: DataFrame, with_ids: bool = True, by_file: bool = False) -> DataFrame:
    """Order lines, cleaned and typed, numbered 1, 2, 3, ... in source order.

    Accepted lines get dense ids; the copies of a line delivered twice take
    consecutive ids.  There is no key test.  ``with_ids=False`` skips the
    numbering, and with it the only shuffle, for consumers that never look
    at the ids.  ``by_file`` numbers the lines of each file from 1.
    """
    cols = list(ORDER_SHEET.columns)
    cleaned = clean_strings(sheet, cols)
    if with_ids:
        counted = F.when(F.col(REASON).isNull(), F.lit(1)).otherwise(F.lit(0))
        units = dense_ids(cleaned, "_id", counted, by_file, judged_orders)
        line_id = F.when(F.col(REASON).isNull(), F.col("_id"))
    else:
        units = judged_orders(cleaned)
        line_id = F.lit(None)
    return units.select(
        line_id.cast("long").alias("order_line_id"),
        "_src_file",
        "_src_row",
        *[F.col(f"_typed_{c}").alias(c) if f"_typed_{c}" in units.columns else F.col(c) for c in cols],
        REASON,
    )


def shipment_rows(sheet: DataFrame) -> DataFrame:
    """Shipment sheet rows cleaned and typed, before merging.

    Adds ``_qty`` (exact decimal), ``_unfit`` (a number too large for that) and
    ``_pos`` (source position).  A missing ETA year is taken from the ETA.
    """
    cleaned = clean_strings(sheet, list(SHIPMENT_SHEET.columns))
    typed = cleaned.select(
        "_src_file",
        "_src_row",
        "_src_time",
        *[parse.parse_date(c).alias(c) if c in SHIPMENT_DATE_COLUMNS else F.col(c) for c in SHIPMENT_SHEET.columns],
        parse.parse_quantity("qty").alias("_qty"),
        F.coalesce(F.col("qty").rlike(parse.NUMBER_PATTERN) & parse.parse_quantity("qty").isNull(), F.lit(False)).alias("_unfit"),
    )
    return typed.withColumn(
        "eta_year", F.coalesce(F.col("eta_year"), F.date_format("eta", "yyyy"))
    ).withColumn("_pos", F.struct("_src_file", "_src_row"))


def shipment_key(part_no: Column, eta: Column) -> Column:
    """Part number followed directly by the arrival day, with text for missing parts."""
    return F.concat(F.coalesce(part_no, F.lit("nan")), F.coalesce(F.date_format(eta, "yyyy-MM-dd"), F.lit("NaT")))


def first_non_null(c: str, pos: str = "_pos") -> Column:
    """The column's first non-NULL value in source order, as a mergeable struct.

    ``min`` over ``(position, value)`` of the non-NULL rows; taking ``min``
    again over such structs merges partial results, so the rule composes
    across aggregation levels.
    """
    return F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v"))))


def unfit(sums: str) -> Column:
    """True for groups with a number, or a sum of them, that is too large to add up."""
    return F.max("_unfit") | ((F.count(sums) > 0) & F.try_sum(sums).isNull())


_SHIPMENT_OTHERS = [c for c in SHIPMENT_COLUMNS if c not in ("shipment_key", "part_no", "eta", "qty")]


def shipment_partials(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable per-group shipment aggregates over sheet rows grouped by ``keys``."""
    return rows.groupBy(*keys).agg(
        F.try_sum("_qty").alias("_qty_sum"),
        unfit("_qty").alias("_unfit"),
        F.min("_pos").alias("_first_pos"),
        F.count(F.lit(1)).alias("_rows"),
        *[first_non_null(c).alias(f"_f_{c}") for c in _SHIPMENT_OTHERS],
    )


def merge_partials(partials: DataFrame, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Merge :func:`shipment_partials` results to coarser ``keys``."""
    return partials.groupBy(*keys).agg(
        F.try_sum("_qty_sum").alias("_qty_sum"),
        unfit("_qty_sum").alias("_unfit"),
        F.min("_first_pos").alias("_first_pos"),
        F.sum("_rows").alias("_rows"),
        *[F.min(f"_f_{c}").alias(f"_f_{c}") for c in _SHIPMENT_OTHERS],
        *(extra or []),
    )


def finish_shipments(merged: DataFrame) -> DataFrame:
    """Shipment units from per-(part, arrival day) aggregates.

    Quantities are truncated toward zero (0 when all are NULL) and the key is
    built; a group is rejected if a text that it keeps is too long, and so
    is one whose quantity doesn't fit a 32-bit integer.
    """
    qty = F.when(~F.col("_unfit"), parse.truncated(F.coalesce(F.col("_qty_sum"), F.lit(0).cast(parse.QTY_DECIMAL))))
    key = shipment_key(F.col("part_no"), F.col("eta"))
    known = {"part_no", "eta", "_qty_sum", "_unfit", "_first_pos", "_rows", *[f"_f_{c}" for c in _SHIPMENT_OTHERS]}
    passthrough = [c for c in merged.columns if c not in known]
    long = _any([longer_than(F.col(f"_f_{c}.v"), MAX_TEXT) for c in SHIPMENT_TEXT_COLUMNS if c != "part_no"] + [longer_than(key, MAX_TEXT)])
    return merged.select(
        key.alias("shipment_key"),
        *[
            qty.alias("qty") if c == "qty"
            else F.col(c) if c in ("part_no", "eta")
            else F.col(f"_f_{c}.v").alias(c)
            for c in SHIPMENT_COLUMNS
            if c != "shipment_key"
        ],
        F.col("_first_pos._src_file").alias("_src_file"),
        F.col("_first_pos._src_row").alias("_src_row"),
        F.when(long, F.lit(TOO_LONG)).when(qty.isNull(), F.lit(BAD_TYPE)).alias(REASON),
        F.col("_rows").alias("source_rows"),
        *passthrough,
    )


def shipments_of(partials: DataFrame) -> DataFrame:
    """Shipment units from partial aggregates, such as those of single workbooks."""
    return finish_shipments(merge_partials(partials, ["part_no", "eta"]))


def merge_shipments(rows: DataFrame) -> DataFrame:
    """One unit per (part number, arrival day), NULL forming its own group.

    Quantities add up (copies count twice); every other column takes its
    first non-NULL value in source order, column by column.  The aggregate
    is partial on the map side, so one hot part costs no more shuffle than
    any other.
    """
    return finish_shipments(shipment_partials(rows, ["part_no", "eta"]))


def shipment_units(sheet: DataFrame) -> DataFrame:
    """Merged shipments keyed by ``shipment_key``; ``_src_*`` is the first source row."""
    return merge_shipments(shipment_rows(sheet))


def accepted(units: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return units.filter(F.col(REASON).isNull()).select(*columns)


def rejects(units: DataFrame, source_table: str) -> DataFrame:
    return units.filter(F.col(REASON).isNotNull()).select(
        F.lit(source_table).alias("source_table"), "_src_file", "_src_row", REASON
    )


def audit(units_by_table: dict[str, DataFrame]) -> DataFrame:
    """Accepted and rejected counts per table, plus a ``total`` row, in one pass."""
    tagged = None
    for name, u in units_by_table.items():
        t = u.select(F.lit(name).alias("source_table"), REASON)
        tagged = t if tagged is None else tagged.unionByName(t)
    counted = tagged.rollup("source_table").agg(
        F.count_if(F.col(REASON).isNull()).alias("accepted"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected"),
    )
    return counted.select(
        F.coalesce(F.col("source_table"), F.lit("total")).alias("source_table"),
        F.col("accepted").cast("long").alias("accepted"),
        F.col("rejected").cast("long").alias("rejected"),
    )
