"""Exports of the order summary view, and of any view stored with the loaded tables.

The view's columns are not fixed; six named date columns are typed when
present (names matched exactly, case included) and every other column
passes through untouched.  The export is a run-stamped CSV dataset with a
header row, dates as yyyy-MM-dd and NULL dates blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partstock.functions import parse
from partstock.functions.text import clean
from partstock.plans import sqltext as Q
from partstock.plans.loads import ORDER_LOAD_SQL, PRODUCT_LOAD_SQL
from partstock.plans.refresh import refresh, tables_root
from partstock.sources import sheets as S
from partstock.sources.store import TableSet, write_stamped

# Date columns of the summary view, spelled exactly as the view spells them.
SUMMARY_DATE_COLUMNS = (
    "order_date",
    "actual_shipment_date",
    "estimated_shipment_date",
    "delivery_date",
    "Desired_delivery_Date",
    "standard_delivery_time",
)


#: Views that a first export stores; from then on the stored ones count.
VIEWS = {
    "order_summary": """
SELECT o.order_line_id, o.estimate_no, o.part_no, o.site_name, o.customer_code, o.qty, o.status, o.order_date,
       o.actual_ship_date AS actual_shipment_date, o.estimated_ship_date AS estimated_shipment_date, o.delivery_date,
       o.desired_delivery AS Desired_delivery_Date,
       CASE WHEN unix_date(o.order_date) + CAST(p.lead_time AS BIGINT)
                 BETWEEN unix_date(DATE '0001-01-01') AND unix_date(DATE '9999-12-31')
            THEN date_from_unix_date(try_cast(unix_date(o.order_date) + CAST(p.lead_time AS BIGINT) AS INT)) END AS standard_delivery_time
FROM {orders} o LEFT JOIN {products} p ON o.part_no = p.part_no
""",
}


def type_summary(view: DataFrame, date_columns: tuple[str, ...] = SUMMARY_DATE_COLUMNS) -> DataFrame:
    """Type the named date columns that are present; keep column order."""
    names = set(date_columns)
    return view.select(
        *[parse.parse_date(clean(c)).alias(c) if c in names and kind == "string" else F.col(f"`{c}`") for c, kind in view.dtypes]
    )


def display_dates(df: DataFrame) -> DataFrame:
    """Dates as yyyy-MM-dd text for spreadsheet output; NULL stays NULL (blank)."""
    return df.select(
        *[
            F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd").alias(f.name)
            if f.dataType.typeName() == "date"
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def export_summary(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> tuple[DataFrame, str]:
    typed = type_summary(S.read_summary_view(spark, tables_dir))
    root = (output_dir + "/exports") if output_dir else None
    path = write_stamped(display_dates(typed), "summary_export", root, fmt="csv")
    return typed, path


def summary_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the summary view with its date columns typed; returns the typed rows."""
    return export_summary(spark, tables_dir, output_dir)[0]


def export_view(spark: SparkSession, view: str = "order_summary", output_dir: str | None = None) -> DataFrame:
    """Export a view stored with the loaded tables; returns its typed rows."""
    tables = TableSet(spark, tables_root(spark, output_dir))
    if view in VIEWS and view not in tables.snapshot().state["views"]:
        tables.publish({}, views={view: VIEWS[view]})
    typed = type_summary(tables.snapshot().view(view))
    write_stamped(display_dates(typed), view, (output_dir + "/exports") if output_dir else None, fmt="csv")
    return typed


def loaded_view_export(spark: SparkSession, tables_dir: str, view: str = "order_summary", output_dir: str | None = None) -> DataFrame:
    """Load order lines and the product master, then export a view over them by name."""
    refresh(spark, tables_dir, ("orders", "products"), output_dir)
    return export_view(spark, view, output_dir)


def refresh_and_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Full refresh, published first; only then the summary export.

    If the refresh raises, nothing is exported.
    """
    refresh(spark, tables_dir, output_dir=output_dir)
    return summary_export(spark, tables_dir, output_dir)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the typed rows of the export.

_SUMMARY_VIEW_COLUMNS = (
    "estimate_no", "part_no", "site_name", "customer_code", "qty", "status", *SUMMARY_DATE_COLUMNS,
)

SUMMARY_EXPORT_SQL = (
    "SELECT "
    + ", ".join(
        f'{Q.date(Q.clean(chr(34) + c + chr(34)))} AS "{c}"' if c in SUMMARY_DATE_COLUMNS else f'"{c}"'
        for c in _SUMMARY_VIEW_COLUMNS
    )
    + " FROM summary_view"
)

LOADED_VIEW_EXPORT_SQL = f"""
SELECT o.order_line_id, o.estimate_no, o.part_no, o.site_name, o.customer_code, o.qty, o.status, o.order_date,
       o.actual_ship_date AS actual_shipment_date, o.estimated_ship_date AS estimated_shipment_date, o.delivery_date,
       {Q.date("o.desired_delivery")} AS "Desired_delivery_Date",
       CASE WHEN date_diff('day', DATE '1970-01-01', o.order_date) + CAST(p.lead_time AS BIGINT)
                 BETWEEN date_diff('day', DATE '1970-01-01', DATE '0001-01-01') AND date_diff('day', DATE '1970-01-01', DATE '9999-12-31')
            THEN o.order_date + p.lead_time END AS standard_delivery_time
FROM ({ORDER_LOAD_SQL}) o LEFT JOIN ({PRODUCT_LOAD_SQL}) p ON o.part_no = p.part_no
"""
