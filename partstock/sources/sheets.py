"""Sheet extracts: declared schemas and readers.

A sheet extract holds every cell as text, as a spreadsheet reader returns
it, plus three provenance columns: ``_src_file`` (workbook path),
``_src_row`` (1-based sheet row, the header is row 1) and ``_src_time``
(when the workbook arrived).  Source order is ``(_src_file, _src_row)``;
rows equal in both are copies of one delivered row.

Extracts are read with a declared schema, never an inferred one, so a new
stray column or a changed type in one file cannot silently change a load.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROVENANCE = ("_src_file", "_src_row", "_src_time")


@dataclass(frozen=True)
class SheetSpec:
    """A sheet extract: its table name, data columns and column headers.

    ``headers`` maps the header text found in a workbook to the column name,
    for workbooks read with :mod:`partstock.sources.workbook`.
    """

    name: str
    columns: tuple[str, ...]
    headers: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField("_src_file", T.StringType(), False),
                T.StructField("_src_row", T.LongType(), False),
                T.StructField("_src_time", T.TimestampNTZType(), False),
            ]
            + [T.StructField(c, T.StringType(), True) for c in self.columns]
        )


PRODUCT_SHEET = SheetSpec(
    "product_sheet",
    (
        "part_no", "remark", "category", "set_of_ten", "customer_model", "model",
        "unit_price", "lead_time", "opening_stock",
    ),
    {
        # Product master headers as they appear in the workbook.
        "Delta_PartNO": "part_no",
        "Remark": "remark",
        "Category": "category",
        "1SET10PCS": "set_of_ten",
        "Customer_Model_Name": "customer_model",
        "Model": "model",
        "税抜単価": "unit_price",
        "標準納期": "lead_time",
        "月末SAP庫存": "opening_stock",
    },
)

SHIPMENT_SHEET = SheetSpec(
    "shipment_sheet",
    (
        "po_date", "item", "po_no", "part_no", "qty", "ex_factory_date", "etd",
        "eta", "original_eta", "ship_method", "eta_year", "status",
    ),
    {
        # Factory shipment headers as they appear in the workbook.
        "PO_Date": "po_date",
        "Item": "item",
        "PO_NO": "po_no",
        "Part_No": "part_no",
        "Qty": "qty",
        "Actual_Ex_fac_date": "ex_factory_date",
        "ETD_SH": "etd",
        "ETA_FLTC": "eta",
        "Original_ETA": "original_eta",
        "ship_method": "ship_method",
        "ETA_Year": "eta_year",
        "Status": "status",
    },
)

ORDER_SHEET = SheetSpec(
    "order_sheet",
    (
        "po_received", "pull_in_history", "quote_reply_status", "order_date",
        "estimate_no", "status", "actual_ship_date", "estimated_ship_date",
        "delivery_date", "desired_delivery", "standard_delivery", "site_name",
        "planning_name", "set_label", "foc_option", "part_no", "qty", "orderer",
        "person_in_charge", "recipient", "contact_person", "contact_address",
        "contact_phone", "contact_notes", "so_no", "dn_no", "customer_code",
        "unit_price", "quote_price", "quote_price_with_tax", "waybill_no",
    ),
    {
        # Order book headers as they appear in the workbook.
        "注文書受領": "po_received",
        "Pull in 履歴": "pull_in_history",
        "見積書回答状況": "quote_reply_status",
        "注文日": "order_date",
        "DEJ見積り番号": "estimate_no",
        "注文書": "status",
        "實際出荷日": "actual_ship_date",
        "預計出荷日": "estimated_ship_date",
        "納品日": "delivery_date",
        "希望納期": "desired_delivery",
        "標準納期": "standard_delivery",
        "工事名/局名": "site_name",
        "品名・規格(PSI)": "planning_name",
        "SET": "set_label",
        "FOC/Option": "foc_option",
        "品名・規格": "part_no",
        "台数": "qty",
        "発注先": "orderer",
        "担当者": "person_in_charge",
        "送り先": "recipient",
        "連絡人": "contact_person",
        "住所": "contact_address",
        "電話": "contact_phone",
        "註": "contact_notes",
        "SO＃": "so_no",
        "DN＃": "dn_no",
        "CustomerCode": "customer_code",
        "單價": "unit_price",
        "見積り＄(請求税抜き)": "quote_price",
        "見積り＄(請求税込み)": "quote_price_with_tax",
        "送り状番号": "waybill_no",
    },
)

INSTALLER_SHEET = SheetSpec(
    "installer_sheet",
    ("installer", "customer_code"),
    {
        # Installer sheet headers as they appear in the workbook.
        "ASP施工店": "installer",
        "Customer code": "customer_code",
    },
)

SHEETS = {s.name: s for s in (PRODUCT_SHEET, SHIPMENT_SHEET, ORDER_SHEET, INSTALLER_SHEET)}

ALIASES_SCHEMA = T.StructType(
    [T.StructField("alias", T.StringType(), False), T.StructField("part_no", T.StringType(), False)]
)
EXCLUDED_SCHEMA = T.StructType([T.StructField("part_no", T.StringType(), False)])

SUMMARY_VIEW = "summary_view"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_sheet(spark: SparkSession, tables_dir: str, spec: SheetSpec) -> DataFrame:
    """Read a sheet extract stored as Parquet, with its declared string schema."""
    return spark.read.schema(spec.schema).parquet(table_path(tables_dir, spec.name))


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sheet(spark, tables_dir, PRODUCT_SHEET)


def read_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sheet(spark, tables_dir, SHIPMENT_SHEET)


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sheet(spark, tables_dir, ORDER_SHEET)


def read_installers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sheet(spark, tables_dir, INSTALLER_SHEET)


def read_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant part number to main part number; one hop resolves every alias."""
    return spark.read.schema(ALIASES_SCHEMA).parquet(table_path(tables_dir, "part_aliases"))


def read_excluded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part numbers left out of inventory reports."""
    return spark.read.schema(EXCLUDED_SCHEMA).parquet(table_path(tables_dir, "excluded_parts"))


def read_summary_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An extract of the order summary reporting view; its columns are not fixed."""
    return spark.read.parquet(table_path(tables_dir, SUMMARY_VIEW))


def read_csv_sheet(spark: SparkSession, path: str, spec: SheetSpec) -> DataFrame:
    """Read a CSV extract (header row, provenance columns included) as text."""
    return spark.read.schema(spec.schema).option("header", True).option("multiLine", True).csv(path)
