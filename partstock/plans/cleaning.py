"""Cleaning and typing passes over raw sheet extracts.

These expose the building blocks of the loaders as queries of their own:
table-wide text cleaning, date and number typing, and the name-driven
typing pass used for exported views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from partstock.functions import parse
from partstock.functions.text import WHITE_SPACE, clean, clean_strings
from partstock.operators.loading import ORDER_DATE_COLUMNS
from partstock.plans import sqltext as Q
from partstock.sources import sheets as S

# Java regex class of the characters that cleaning strips from both ends.
BLANK_PATTERN = "^[" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITE_SPACE) + "]*$"


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order sheet with every text value cleaned; rows, columns and order kept."""
    return clean_strings(S.read_orders(spark, tables_dir))


def coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order sheet's four date columns typed; unparseable cells become NULL."""
    o = S.read_orders(spark, tables_dir)
    return o.select("_src_file", "_src_row", *[parse.parse_date(clean(c)).alias(c) for c in ORDER_DATE_COLUMNS])


def coerce_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment quantities parsed from text; anything but a plain number is NULL."""
    s = S.read_shipments(spark, tables_dir)
    return s.select(
        "_src_file", "_src_row", F.col("qty").alias("qty_text"), parse.parse_number(clean("qty")).alias("qty")
    )


def type_dates_by_name(df: DataFrame, marker: str = "Date") -> DataFrame:
    """Type every text column whose name contains ``marker`` (case-sensitive) as a date."""
    return df.select(
        *[
            parse.parse_date(clean(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) and marker in f.name
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def coerce_dates_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy typing of the summary view: only columns named with 'Date' become dates."""
    return type_dates_by_name(S.read_summary_view(spark, tables_dir))


def is_blank(col: str) -> F.Column:
    """A non-NULL cell that cleaning turns into NULL: empty or only white space."""
    return F.col(col).isNotNull() & F.col(col).rlike(BLANK_PATTERN)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).

_ORDER_ALL = ["_src_file", "_src_row", "_src_time", *S.ORDER_SHEET.columns]

NORMALIZE_TEXT_SQL = (
    "SELECT "
    + ", ".join(c if c in ("_src_row", "_src_time") else f"{Q.clean(c)} AS {c}" for c in _ORDER_ALL)
    + " FROM order_sheet"
)

COERCE_DATES_SQL = (
    "SELECT _src_file, _src_row, "
    + ", ".join(f"{Q.date(Q.clean(c))} AS {c}" for c in ORDER_DATE_COLUMNS)
    + " FROM order_sheet"
)

COERCE_NUMBER_SQL = f"SELECT _src_file, _src_row, qty AS qty_text, {Q.number(Q.clean('qty'))} AS qty FROM shipment_sheet"

# The summary view's text columns, in view order; only one is named with 'Date'.
_SUMMARY_COLUMNS = (
    "estimate_no", "part_no", "site_name", "customer_code", "qty", "status", "order_date",
    "actual_shipment_date", "estimated_shipment_date", "delivery_date", "Desired_delivery_Date",
    "standard_delivery_time",
)

COERCE_DATES_BY_NAME_SQL = (
    "SELECT "
    + ", ".join(f'{Q.date(Q.clean(chr(34) + c + chr(34)))} AS "{c}"' if "Date" in c else f'"{c}"' for c in _SUMMARY_COLUMNS)
    + " FROM summary_view"
)
